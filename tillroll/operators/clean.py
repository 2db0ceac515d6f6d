"""Cleaning of raw invoice lines into the 18-column line table.

The steps run in a fixed order: rename, drop exact copies, parse dates and
add the calendar, flag cancellations, keep valid lines, fill guest ids,
standardise text, drop noise descriptions, add revenue and category.
Exact-copy removal is the only shuffle; every other step is a projection or a
filter that Catalyst fuses into one whole-stage-codegen stage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll import schema as S
from tillroll.functions.dates import calendar_columns, parse_invoice_time
from tillroll.functions.numeric import money, pct, rnd
from tillroll.functions.text import first_word, snake_case, strip_ws, title_case
from tillroll.session import cut_lineage

POPULATIONS = ("sales", "known", "cancelled")
#: Copies of a rejected row that one task writes out at a time.
COPIES_PER_PART = 10_000
#: Up to this many distinct descriptions and countries are cleaned once each and then looked up.
MOST_TEXTS = 100_000
#: A task drops the copies of about so many lines, which it has to hold in memory.
LINES_PER_TASK = 500_000


def canonical_columns(df: DataFrame) -> DataFrame:
    """Snake-case the raw names and map them onto the cleaned table's names.

    ``Customer ID`` and ``customer_id`` both become ``customer_id``; ``StockCode``
    and ``stock_code`` both become ``stockcode``. Two inputs that end up with the
    same name are an error rather than a silent overwrite.
    """
    names = []
    for raw in df.columns:
        name = snake_case(raw)
        names.append(S.NAME_ALIASES.get(name, name))
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after normalising: {names}")
    return df.toDF(*names)


def tasks_for(lines: int, df: DataFrame) -> list[int]:
    """The number of tasks to deal so many lines to, or nothing where Spark's own choice keeps them small enough.

    Spark's number is fixed, so that each task would hold more lines as the history grows.
    """
    tasks = -(-lines // LINES_PER_TASK)
    return [tasks] if tasks > df.sparkSession.sparkContext.defaultParallelism else []


def dedupe_rows(df: DataFrame, lines: int = 0) -> DataFrame:
    """Rows equal in every column (nulls equal) count once; ``lines`` tells how many there are, if known.

    Equal rows share their invoice, so whole invoices are brought together first. Their lines stay
    side by side, where what they have in common compresses well, and no task has to hold the
    distinct rows of its whole input.
    """
    return df.repartition(*tasks_for(lines, df), "invoice").dropDuplicates()


def cancelled_flag(invoice: Column, prefix: str = "C") -> Column:
    """Case-sensitive prefix test; a null invoice is not cancelled."""
    return F.coalesce(invoice.startswith(prefix), F.lit(False))


def valid_flag(is_cancelled: Column, quantity: Column, price: Column) -> Column:
    """Cancelled lines stay; other lines need quantity > 0 and price > 0 (nulls fail)."""
    return is_cancelled | F.coalesce((quantity > 0) & (price > 0), F.lit(False))


def clean_customer_id(col: Column, guest: str = S.GUEST) -> Column:
    """Null becomes the guest id; otherwise strip white space and one trailing '.0'."""
    stripped = strip_ws(col)
    no_suffix = F.when(stripped.endswith(".0"), stripped.substr(F.lit(1), F.length(stripped) - 2)).otherwise(stripped)
    return F.coalesce(no_suffix, F.lit(guest))


def clean_text(col: Column, null_text: str | None = S.NULL_TEXT) -> Column:
    """Strip, lower-case, capitalise each letter run; null becomes ``null_text``."""
    cased = title_case(strip_ws(col))
    return cased if null_text is None else F.coalesce(cased, F.lit(null_text))


def noise_flag(description: Column, values=S.NOISE_DESCRIPTIONS) -> Column:
    """True when the cleaned description is one of the noise values."""
    return F.coalesce(description.isin(list(values)), F.lit(False))


def raw_noise_flag(raw_description: Column, values=S.NOISE_DESCRIPTIONS) -> Column:
    """noise_flag of the cleaned text, evaluated on the raw text.

    Title-casing changes letters only, so for noise values without letters the
    test needs just the strip. Catalyst pushes this filter below the dedupe,
    where it is then cheap.
    """
    values = list(values)
    if any(ch.isalpha() for v in values for ch in v):
        return noise_flag(clean_text(raw_description), values)
    # Few texts hold a noise value at all, which a plain search tells faster than the strip.
    holds = reduce(lambda a, b: a | b, [raw_description.contains(v) for v in values], F.lit(False))
    return F.coalesce(holds & strip_ws(raw_description).isin(values), F.lit(False))


def drop_noise(
    df: DataFrame, col: str = "description", values=S.NOISE_BLOCKLIST, ignore_case: bool = False
) -> DataFrame:
    """Drop rows whose ``col`` is in ``values``; a null never matches.

    On cleaned (title-cased) descriptions the exact comparison leaves fee and
    postage lines in, as the standard cleaning does; ``ignore_case=True``
    drops every blocklist value whatever its case.
    """
    c = F.col(col)
    if ignore_case:
        hit = F.lower(c).isin(sorted({v.lower() for v in values}))
    else:
        hit = c.isin(list(values))
    return df.where(~F.coalesce(hit, F.lit(False)))


def exact_price(price: Column) -> Column:
    """Unit price as an exact 4-decimal value; NaN is no price."""
    return F.when(~F.isnan(price), price.try_cast(S.PRICE_TYPE))


def cleaned_texts(raw: DataFrame, most: int = MOST_TEXTS) -> DataFrame | None:
    """The distinct descriptions and countries of raw lines, each cleaned once, with its first word.

    A catalogue has far fewer texts than the history has lines. None if there are more than ``most``,
    too many to send to every task.
    """
    texts = raw.select(F.explode(F.array("description", "country")).alias("text")).where("text is not null").distinct()
    cleaned = texts.limit(most + 1).select("text", clean_text(F.col("text")).alias("cleaned"))
    cleaned = cut_lineage(cleaned.select("*", first_word(F.col("cleaned")).alias("first_word")))
    return cleaned if cleaned.count() <= most else None


def _looked_up(df: DataFrame, column: str, texts: DataFrame) -> DataFrame:
    """Add the cleaned text of a column and its first word, as ``_<column>`` and ``_<column>_word``."""
    found = texts.toDF("_text", f"_{column}", f"_{column}_word")
    return df.join(F.broadcast(found), F.col(column) == F.col("_text"), "left").drop("_text")


def standardise(df: DataFrame, carry: tuple[str, ...] = (), texts: DataFrame | None = None) -> DataFrame:
    """Row-wise cleaning of renamed raw lines, without dedupe and without filters.

    Adds the flags ``_valid``, ``_noise`` and ``_guest_filled`` so callers can
    filter or count them; columns named in ``carry`` pass through unchanged.
    With ``texts``, the ``cleaned_texts`` of these lines or of more, descriptions and
    countries are looked up there instead of being cleaned line by line.
    """
    if texts is None:
        description, country = clean_text(F.col("description")), clean_text(F.col("country"))
        category, known_word = first_word(F.col("description")), []
    else:
        df = _looked_up(_looked_up(df, "description", texts), "country", texts)
        # Only a missing text is not found.
        description, country = (F.coalesce(f"_{c}", F.lit(S.NULL_TEXT)) for c in ("description", "country"))
        word = F.when(F.col("description").isNull(), first_word(F.lit(S.NULL_TEXT))).otherwise(F.col("_description_word"))
        category, known_word = F.col("_word"), [word.alias("_word")]
    ts = parse_invoice_time(F.col("invoicedate"))
    price = exact_price(F.col("price"))
    is_cancelled = cancelled_flag(F.col("invoice"))
    revenue = (F.col("quantity").cast("decimal(20,0)") * price).cast(S.MONEY_TYPE)
    out = df.select(
        F.col("invoice"),
        F.col("stockcode"),
        description.alias("description"),
        F.col("quantity"),
        ts.alias("invoicedate"),
        price.alias("price"),
        clean_customer_id(F.col("customer_id")).alias("customer_id"),
        country.alias("country"),
        is_cancelled.alias("is_cancelled"),
        revenue.alias("revenue"),
        valid_flag(is_cancelled, F.col("quantity"), F.col("price")).alias("_valid"),
        raw_noise_flag(F.col("description")).alias("_noise"),
        F.col("customer_id").isNull().alias("_guest_filled"),
        *known_word,
        *carry,
    )
    cal = calendar_columns(F.col("invoicedate"))
    return out.select(
        *S.BASE_COLUMNS,
        *[c.alias(n) for n, c in cal.items()],
        "is_cancelled",
        "revenue",
        F.abs("revenue").alias("abs_revenue"),
        category.alias("category"),
        "_valid",
        "_noise",
        "_guest_filled",
        *carry,
    )


def clean_lines(raw: DataFrame, carry: tuple[str, ...] = (), texts: DataFrame | None = None, lines: int = 0) -> DataFrame:
    """Raw invoice lines to the 18-column cleaned line table.

    One row per kept distinct raw row; rows that become equal after cleaning
    all stay. The cleaned table has no unique key. Columns named in ``carry`` come
    first in the result, and only rows that agree in them too are copies. ``texts``
    are the ``cleaned_texts`` of the lines, which save time when there are many lines, and
    ``lines`` is their number, from which more tasks follow.
    """
    distinct = dedupe_rows(canonical_columns(raw), lines)
    cleaned = standardise(distinct, carry, texts)
    return cleaned.where(F.col("_valid") & ~F.col("_noise")).select(*carry, *S.CLEANED_COLUMNS)


def select_population(lines: DataFrame, which: str) -> DataFrame:
    """The sales, known-customer sales, or cancelled rows of the cleaned lines."""
    if which == "sales":
        return lines.where(~F.col("is_cancelled"))
    if which == "known":
        return lines.where(~F.col("is_cancelled") & (F.col("customer_id") != S.GUEST))
    if which == "cancelled":
        return lines.where(F.col("is_cancelled"))
    raise ValueError(f"population must be one of {POPULATIONS}, not {which!r}")


def bi_extract(lines: DataFrame) -> DataFrame:
    """Cleaned lines in the column order the BI dashboard loads; absent columns skipped."""
    present = set(lines.columns)
    return lines.select(*[c for c in S.BI_COLUMNS if c in present])


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Every raw row occurrence the cleaning drops, with the first reason that applies.

    'duplicate' marks each copy beyond the first of rows equal in all eight
    values. One grouping counts the copies. A large count is first split into
    parts of COPIES_PER_PART, which are dealt to all tasks before each is
    written out as rows, so that a row repeated very often burdens no single task.
    """
    raw_copy = [F.col(c).alias(f"_raw_{c}") for c in S.BASE_COLUMNS]
    groups = canonical_columns(raw).groupBy(*S.BASE_COLUMNS).agg((F.count("*") - 1).alias("_copies"))
    carry = (*(f"_raw_{c}" for c in S.BASE_COLUMNS), "_copies")
    judged = standardise(groups.select(*S.BASE_COLUMNS, *raw_copy, "_copies"), carry=carry)
    reason = F.when(~F.col("_valid"), F.lit("invalid")).when(F.col("_noise"), F.lit("noise"))
    judged = judged.select(*[F.col(f"_raw_{c}").alias(c) for c in S.BASE_COLUMNS], reason.alias("reason"), "_copies")

    first = F.struct(F.col("reason"), F.lit(0).cast("bigint").alias("part"), F.lit(1).cast("bigint").alias("rows"))
    parts = F.transform(
        F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_copies") - 1) / COPIES_PER_PART)),
        lambda part: F.struct(
            F.lit("duplicate").alias("reason"),
            part.alias("part"),
            F.least(F.col("_copies") - part * COPIES_PER_PART, F.lit(COPIES_PER_PART)).alias("rows"),
        ),
    )
    none = F.array().cast("array<struct<reason:string,part:bigint,rows:bigint>>")
    entries = F.concat(
        F.when(F.col("reason").isNotNull(), F.array(first)).otherwise(none), F.when(F.col("_copies") > 0, parts).otherwise(none)
    )
    dropped = judged.where("reason is not null or _copies > 0").select(*S.BASE_COLUMNS, F.explode(entries).alias("_entry"))
    dealt = dropped.repartition(*S.BASE_COLUMNS, "_entry")
    return dealt.select(*S.BASE_COLUMNS, "_entry.reason", F.explode(F.sequence(F.lit(1).cast("bigint"), "_entry.rows"))).drop("col")


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """One row accounting for every row the cleaning removes or changes.

    A single aggregation over the groups of equal raw rows gives both the raw
    count (sum of group sizes) and every after-dedupe count, so the audit
    balances by construction and costs one shuffle.
    """
    groups = canonical_columns(raw).groupBy(*S.BASE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    enriched = standardise(groups, carry=("_n",))
    kept = F.col("_valid") & ~F.col("_noise")
    agg = enriched.agg(
        F.sum("_n").alias("raw_rows"),
        F.count(F.lit(1)).alias("after_dedupe"),
        F.count_if(F.col("invoicedate").isNull()).alias("null_dates"),
        F.count_if(F.col("is_cancelled")).alias("cancelled_rows"),
        F.count_if(F.col("_valid")).alias("after_validity"),
        F.count_if(F.col("_valid") & F.col("_guest_filled")).alias("guest_filled"),
        F.count_if(kept).alias("after_noise"),
        F.coalesce(F.sum(F.when(kept & ~F.col("is_cancelled"), F.col("revenue"))), F.lit(0)).alias("_gross"),
        F.count_distinct(F.when(kept, F.col("category"))).alias("categories"),
        F.count_if(kept & F.col("is_cancelled")).alias("cleaned_cancelled"),
        F.count_if(kept & (F.col("customer_id") == S.GUEST)).alias("cleaned_guest"),
    )
    raw_rows = F.coalesce(F.col("raw_rows"), F.lit(0)).cast("bigint")
    return agg.select(
        raw_rows.alias("raw_rows"),
        F.col("after_dedupe"),
        (raw_rows - F.col("after_dedupe")).alias("duplicates_removed"),
        F.col("null_dates"),
        F.col("cancelled_rows"),
        F.col("after_validity"),
        (F.col("after_dedupe") - F.col("after_validity")).alias("invalid_removed"),
        F.col("guest_filled"),
        F.col("after_noise"),
        (F.col("after_validity") - F.col("after_noise")).alias("noise_removed"),
        F.col("after_noise").alias("cleaned_rows"),
        money(F.col("_gross")).alias("gross_revenue"),
        F.col("categories"),
        (raw_rows - F.col("after_noise")).alias("rows_removed"),
        _removed_pct(raw_rows, F.col("after_noise")).alias("removed_pct"),
        F.col("cleaned_cancelled"),
        F.col("cleaned_guest"),
    )


def _removed_pct(raw_rows: Column, cleaned: Column) -> Column:
    return rnd(pct(raw_rows - cleaned, raw_rows), 1)


# DuckDB statement of the same cleaning over a table named invoice_lines.
# Used by the tests as an independent statement of the rules.
_WS = r"[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]"
_STRIP = "regexp_replace(@X@, '^" + _WS + "+|" + _WS + "+$', '', 'g')"
_TITLE = (
    "array_to_string(list_transform(regexp_extract_all(lower(@X@), '(\\p{L}+|[^\\p{L}]+)'), "
    "lambda r: CASE WHEN regexp_matches(r, '^\\p{L}') THEN upper(r[1]) || r[2:] ELSE r END), '')"
)


def _strip_sql(col: str) -> str:
    return _STRIP.replace("@X@", col)


def _text_sql(col: str) -> str:
    return "coalesce(" + _TITLE.replace("@X@", _strip_sql(col)) + ", 'Nan')"


CLEANED_LINES_SQL = f"""
SELECT invoice, stockcode, description, quantity, invoicedate, price, customer_id, country,
       CAST(year(invoicedate) AS INTEGER) AS year, CAST(month(invoicedate) AS INTEGER) AS month,
       strftime(invoicedate, '%B') AS month_name, CAST(quarter(invoicedate) AS INTEGER) AS quarter,
       strftime(invoicedate, '%A') AS day_of_week, CAST(hour(invoicedate) AS INTEGER) AS hour,
       is_cancelled, revenue, abs(revenue) AS abs_revenue,
       nullif(regexp_extract(description, '^([^\\t\\n\\x0B\\f\\r\\x1C-\\x1F\\x{{85}}\\p{{Z}}]+)', 1), '') AS category
FROM (
  SELECT invoice, stock_code AS stockcode, {_text_sql('description')} AS description, quantity,
         CASE WHEN regexp_full_match(invoice_date, '(\\d{{1,2}})/(\\d{{1,2}})/(\\d{{4}}) (\\d{{1,2}}):(\\d{{2}})')
                THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M')
              WHEN regexp_full_match(invoice_date, '(\\d{{4}})-(\\d{{2}})-(\\d{{2}}) (\\d{{2}}):(\\d{{2}}):(\\d{{2}})')
                THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') END AS invoicedate,
         CAST(CASE WHEN NOT isnan(price) THEN price END AS DECIMAL(18,4)) AS price,
         coalesce(regexp_replace({_strip_sql('customer_id')}, '\\.0$', ''), 'GUEST') AS customer_id,
         {_text_sql('country')} AS country,
         coalesce(starts_with(invoice, 'C'), false) AS is_cancelled,
         CAST(quantity * CAST(CASE WHEN NOT isnan(price) THEN price END AS DECIMAL(18,4)) AS DECIMAL(28,4)) AS revenue,
         price AS raw_price
  FROM (SELECT DISTINCT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country
        FROM invoice_lines)
) t
WHERE (is_cancelled OR coalesce(quantity > 0 AND raw_price > 0, false))
  AND description NOT IN ('?', '??', '???')
"""
