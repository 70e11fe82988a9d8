"""Dashboard queries, implemented as DataFrame transformations.

Each report processes all input rows. Filter the input first with ``Table.read(start, end)`` or
the functions in ``tidegauge.operators.filters``.
"""
