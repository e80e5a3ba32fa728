"""Compact binary encoding of string IDs to reduce shuffle size. It is lossless, so distinct IDs never collide.

Shuffle compression only removes repeated sequences, which leaves a hex-encoded hash at twice its binary size. Hex
IDs are therefore decoded to bytes, other IDs keep their text, and a prefix byte marks which encoding was used.
Nulls are preserved.
"""


def compact_id_sql(id_expr: str) -> str:
    """Return a SQL expression that encodes a string ID as binary."""
    decoded = f"if(octet_length({id_expr}) % 2 = 0 AND {id_expr} = lower({id_expr}), unhex({id_expr}), NULL)"
    return f"coalesce(concat(X'01', {decoded}), concat(X'00', binary({id_expr})))"


def text_id_sql(encoded_expr: str) -> str:
    """Return a SQL expression that decodes an ID encoded by `compact_id_sql`."""
    payload = f"substring({encoded_expr}, 2)"
    return f"if(substring({encoded_expr}, 1, 1) = X'01', lower(hex({payload})), string({payload}))"
