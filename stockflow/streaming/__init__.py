"""Streaming jobs that update warehouse tables as files arrive.

Each job takes streaming DataFrames and a warehouse, processes all available data, and then either
stops or polls at the ``watch`` interval (such as ``"1 minute"``). Files can arrive weeks late and
must still be processed, so no job uses a watermark.
"""
