"""DataFrame operators of the ledger reports.

Operators take tables whose address and hash columns are already lower-cased
(see :func:`chainledger.operators.common.lowered`) but not yet de-duplicated:
each operator filters first and collapses exact repeats afterwards, so the
de-duplicating shuffle only carries the rows and columns it needs.
"""
