"""All reference SQL statements by query name (see plans/*_sql.py)."""

from marketstream.plans.retail_sql import REFERENCE_SQL as _RETAIL
from marketstream.plans.trades_sql import REFERENCE_SQL as _TRADES

ORACLES: dict[str, str] = {**_RETAIL, **_TRADES}
