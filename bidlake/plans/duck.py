"""Shared fragments of the DuckDB reference SQL.

The reference SQL reads the raw tables (views named like the tables) and
states each result independently of the Spark operators.  These fragments
keep the repeated parts (null defaults, funnel measures, id lists, tags,
Java-style parsing) in one place.
"""

from __future__ import annotations

from bidlake import schema as S
from bidlake.functions.text import UNICODE_DIGIT_VALUES, UNICODE_DIGITS

_DEFAULTS = {"string": "''", "int": "0", "double": "0.0"}

# The log with null numbers as 0 and null text as '' (as ingest writes it).
CLEAN_LOG = "SELECT " + ", ".join(
    f'coalesce("{name}", {_DEFAULTS[kind]}) AS "{name}"' for name, kind in S.AD_LOG_FIELDS
) + " FROM ad_log"

# Nine funnel measures as aggregate expressions over CLEAN_LOG columns.
MEASURES = """
  CAST(count_if(requestmode = 1 AND processnode >= 1) AS BIGINT) AS raw_requests,
  CAST(count_if(requestmode = 1 AND processnode >= 2) AS BIGINT) AS valid_requests,
  CAST(count_if(requestmode = 1 AND processnode = 3) AS BIGINT) AS ad_requests,
  CAST(count_if(iseffective = 1 AND isbilling = 1 AND isbid = 1) AS BIGINT) AS bids,
  CAST(count_if(iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0) AS BIGINT) AS wins,
  CAST(count_if(iseffective = 1 AND requestmode = 2) AS BIGINT) AS impressions,
  CAST(count_if(iseffective = 1 AND requestmode = 3) AS BIGINT) AS clicks,
  CAST(coalesce(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1
       AND NOT isnan(winprice) THEN TRY_CAST(winprice AS DECIMAL(28,6)) END), 0) AS DOUBLE) / 1000 AS ad_cost,
  CAST(coalesce(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1
       AND NOT isnan(adpayment) THEN TRY_CAST(adpayment AS DECIMAL(28,6)) END), 0) AS DOUBLE) / 1000 AS ad_spend
"""

# Rates and column order of a funnel report over a CTE ``m`` of measures.
RATES = """
  raw_requests, valid_requests, ad_requests, bids, wins,
  coalesce(CAST(wins AS DOUBLE) / nullif(bids, 0), 0.0) AS win_rate,
  impressions, clicks,
  coalesce(CAST(clicks AS DOUBLE) / nullif(impressions, 0), 0.0) AS click_rate,
  ad_cost, ad_spend
"""


def funnel_sql(keys: list[str], key_exprs: list[str] | None = None, rates: bool = True,
               source: str = CLEAN_LOG) -> str:
    """Funnel per ``keys`` over ``source``; ``key_exprs`` computes the keys if given."""
    exprs = key_exprs or keys
    key_select = ", ".join(f"{e} AS {k}" for e, k in zip(exprs, keys))
    group = "GROUP BY ALL" if keys else ""
    inner = f"SELECT {key_select + ',' if keys else ''} {MEASURES} FROM ({source}) l {group}"
    outer_keys = ", ".join(keys) + ", " if keys else ""
    if not rates:
        return f"SELECT * FROM ({inner}) m"
    return f"SELECT {outer_keys}{RATES} FROM ({inner}) m"


# Java's Character.isWhitespace set, for blank tests in RE2 syntax.
JAVA_SPACE_CLASS = r"[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]"


def not_blank(expr: str) -> str:
    return f"regexp_matches({expr}, '[^{JAVA_SPACE_CLASS[1:-1]}]')"


def id_list(alias: str = "l") -> str:
    """The non-blank device ids of a log row, in priority order, as a list."""
    items = ", ".join(
        f"CASE WHEN {not_blank(f'{alias}.{col}')} THEN '{prefix}: ' || {alias}.{col} END"
        for col, prefix in S.ID_COLUMNS
    )
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


def log_day() -> str:
    """The date that ``requestdate`` starts with, written with dashes or slashes, else null."""
    return r"""(CASE WHEN regexp_matches(left(requestdate, 10), '^\d{4}(-\d\d-|/\d\d/)\d\d$')
  THEN TRY_CAST(replace(left(requestdate, 10), '/', '-') AS DATE) END)"""


def java_double(expr: str) -> str:
    """Text read as Java's Double.parseDouble; unparsable gives 0.0 (decimal forms only)."""
    t = f"regexp_replace({expr}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    pattern = r"^[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?)$"
    body = f"regexp_replace({t}, '[fFdD]$', '')"
    return (f"(CASE WHEN regexp_matches({t}, '{pattern}') THEN "
            f"coalesce(TRY_CAST(replace(replace({body}, 'Infinity', 'inf'), 'NaN', 'nan') AS DOUBLE), 0.0) "
            f"ELSE 0.0 END)")


def geohash_code(lon: str, lat: str) -> str:
    """40-bit geohash code (8 characters) of double expressions, by bit interleaving."""
    x = f"least(CAST(floor(({lon} + 180.0) / 360.0 * 1048576.0) AS BIGINT), 1048575)"
    y = f"least(CAST(floor(({lat} + 90.0) / 180.0 * 1048576.0) AS BIGINT), 1048575)"
    bits = []
    for p in range(40):
        src = x if p % 2 == 0 else y
        bits.append(f"(((({src}) >> {19 - p // 2}) & 1) << {39 - p})")
    return "(" + " | ".join(bits) + ")"


def geohash_text(code: str) -> str:
    """The 8 base-32 characters of a 40-bit geohash code column."""
    return " || ".join(
        f"substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((({code} >> {35 - 5 * k}) & 31) AS INTEGER) + 1, 1)"
        for k in range(8)
    )


def components_sql(edges: str, extra_ids: str | None = None) -> str:
    """``(id, component)`` over ``edges`` (columns src, dst), by keyed label propagation.

    ``extra_ids`` is an optional query of one column of further vertex ids.
    Each round lowers a vertex's label to the smallest label among the
    vertices that changed in the previous round.
    """
    extra = f" UNION SELECT x, x FROM ({extra_ids}) v(x)" if extra_ids else ""
    return f"""
WITH RECURSIVE e AS ({edges}),
u AS (SELECT src AS a, dst AS b FROM e UNION SELECT dst, src FROM e
      UNION SELECT src, src FROM e UNION SELECT dst, dst FROM e{extra}),
lab(id, label) USING KEY (id) AS (
  SELECT a, min(b) FROM u GROUP BY a
  UNION
  SELECT u.a, min(w.label)
  FROM lab w JOIN u ON u.b = w.id JOIN recurring.lab cur ON cur.id = u.a
  GROUP BY u.a, cur.label
  HAVING min(w.label) < cur.label
)
SELECT id, label AS component FROM lab"""


# The cleaned log with Java-read coordinates and the in-box geohash cell.
CELLS = f"""(SELECT *, lon_d BETWEEN 73 AND 135 AND lat_d BETWEEN 3 AND 54 AS in_box,
   CASE WHEN lon_d BETWEEN 73 AND 135 AND lat_d BETWEEN 3 AND 54 THEN
   {geohash_text(geohash_code('lon_d', 'lat_d'))} END AS geohash
 FROM (SELECT *, {java_double('"long"')} AS lon_d, {java_double('lat')} AS lat_d FROM ({CLEAN_LOG})))"""


def java_int(expr: str) -> str:
    """Text read as Java's Integer.parseInt (digits of every script); anything else gives 0."""
    t = f"translate({expr}, '{UNICODE_DIGITS}', '{UNICODE_DIGIT_VALUES}')"
    return (f"(CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+$') "
            f"THEN coalesce(TRY_CAST({t} AS INTEGER), 0) ELSE 0 END)")
