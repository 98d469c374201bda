"""DataFrame-to-DataFrame transformations, independent of table storage.

``ranking``, ``ordered``, ``joins`` and ``graphs`` are general-purpose operators that handle
key skew. The other modules build the retail business logic on top of them.
"""
