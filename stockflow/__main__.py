import sys

from stockflow.cli import main

sys.exit(main())
