"""The load plans: whole jobs from the sources to the warehouse and its exports.

Each module has one ``run`` function. A plan changes the warehouse in a single transaction, so a
run that stops has no effect and is simply started again.
"""
