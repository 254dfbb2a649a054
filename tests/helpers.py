import math
from collections import Counter


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(_norm(float(x)) if isinstance(x, (int, float)) else _norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(records):
    return Counter(tuple(_norm(v) for v in r) for r in records)


def spark_rows(df, cols=None):
    cols = cols or df.columns
    return rows_of([tuple(r[c] for c in cols) for r in df.select(*cols).collect()])


def duck_rows(con, sql, cols):
    rel = con.execute(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()
    return rows_of(rel)
