-- include: run_mirror
