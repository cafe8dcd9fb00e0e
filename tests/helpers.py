import math
from decimal import Decimal


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return str(v)
    return v


def bag(rows):
    """Rows as a sorted list of normalised tuples (order-insensitive comparison with repeats)."""
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
