-- include: read_query
