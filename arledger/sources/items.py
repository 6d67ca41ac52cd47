"""Invoice line text: parsing request text into item rows, and rendering lines back to text.

Parsing runs inside each request row with array functions (split, filter, transform), so it
needs no shuffle; only the accepted lines are exploded into rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arledger.functions import text as tx
from arledger.operators.tenants import LINE_BREAK
from arledger.sources.schemas import MONEY

INT_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

ITEM_COLUMNS = ("request_id", "line_no", "item_description", "quantity", "unit_price")


def parse_int(s: Column) -> Column:
    """An integer written in plain digits, else null (no fractions, no separators)."""
    return F.when(s.rlike(INT_TEXT), s.try_cast("int"))


def parse_price(s: Column) -> Column:
    """A finite decimal number, else null ('nan', 'inf' and junk give null)."""
    return F.when(s.rlike(DECIMAL_TEXT), s.try_cast(MONEY))


def split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), LINE_BREAK)


def parse_item_text(text: Column) -> Column:
    """Array of parsed lines: each non-blank stripped line split on '|' into three stripped fields.

    Each element has line_no (over kept lines), item_description, quantity, unit_price, ok and
    the stripped line.
    """
    kept = F.filter(F.transform(split_lines(text), lambda line: tx.ustrip(line)), lambda line: line != "")
    # One pass for each step, as an expression used twice inside a pass would be computed twice.
    split = F.transform(kept, lambda line: F.struct(line.alias("line"), F.split(line, r"\|", -1).alias("parts")))
    stripped = F.transform(
        split,
        lambda x: F.struct(
            x["line"].alias("line"), F.size(x["parts"]).alias("n"),
            *[tx.ustrip(F.get(x["parts"], i)).alias(name) for i, name in enumerate(("item_description", "quantity", "unit_price"))],
        ),
    )
    typed = F.transform(
        stripped, lambda x: x.withField("quantity", parse_int(x["quantity"])).withField("unit_price", parse_price(x["unit_price"]))
    )
    return F.transform(
        typed,
        lambda x, i: F.struct(
            (i + 1).cast("int").alias("line_no"), x["item_description"].alias("item_description"), x["quantity"].alias("quantity"),
            x["unit_price"].alias("unit_price"),
            ((x["n"] == 3) & x["quantity"].isNotNull() & x["unit_price"].isNotNull()).alias("ok"), x["line"].alias("line"),
        ),
    )


def _explode_accepted(df: DataFrame, parsed: Column) -> tuple[DataFrame, DataFrame]:
    """Rows of accepted requests, and (request_id, first bad line) of rejected ones.

    The accept test sits inside the generator's input rather than in a filter: a filter would
    be pushed below the projection and evaluate the whole parse again.
    """
    p = df.select("request_id", parsed.alias("__lines"))
    accept = F.forall("__lines", lambda x: x["ok"]) & (F.size("__lines") > 0)
    kept = F.when(accept, F.col("__lines")).otherwise(F.array_compact(F.array(F.lit(None).cast(p.schema["__lines"].dataType.elementType))))
    rows = p.select("request_id", F.inline(kept)).select(*ITEM_COLUMNS)
    first_bad = F.try_element_at(F.filter("__lines", lambda x: ~x["ok"]), F.lit(1))
    rejects = p.select("request_id", first_bad.alias("__bad")).filter(F.col("__bad").isNotNull()).select(
        "request_id", F.col("__bad.line_no").alias("line_no"), F.col("__bad.line").alias("line"), F.lit("items").alias("reason")
    )
    return rows, rejects


def ingest_item_text(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Item rows of create and edit requests, and rejects (request_id, first bad line).

    A request with any bad line gives no rows; one without kept lines gives none either.
    """
    r = requests.filter(F.col("kind").isin("create", "edit") & F.col("items_text").isNotNull()).dropDuplicates(["request_id"])
    return _explode_accepted(r, parse_item_text(F.col("items_text")))


def parse_item_tokens(tokens: Column) -> Column:
    """Array of parsed 'description:qty:price' tokens; tokens without exactly two colons are
    dropped; the description is kept unstripped."""
    split = F.transform(tokens, lambda t: F.split(t, ":", -1))
    kept = F.filter(split, lambda parts: F.size(parts) == 3)

    def one(parts: Column, i: Column) -> Column:
        qty = parse_int(tx.ustrip(F.get(parts, 1)))
        price = parse_price(tx.ustrip(F.get(parts, 2)))
        return F.struct(
            (i + 1).cast("int").alias("line_no"), F.get(parts, 0).alias("item_description"), qty.alias("quantity"),
            price.alias("unit_price"), (qty.isNotNull() & price.isNotNull()).alias("ok"),
            F.array_join(parts, ":").alias("line"),
        )

    return F.transform(kept, one)


def ingest_item_tokens(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Item rows from command-line style tokens, one token per line of the create requests' text
    with '|' written as ':'."""
    r = requests.filter(F.col("kind") == "create").dropDuplicates(["request_id"])
    tokens = F.transform(split_lines(F.col("items_text")), lambda line: F.replace(line, F.lit("|"), F.lit(":")))
    tokens = F.when(F.col("items_text").isNotNull(), tokens).otherwise(F.array().cast("array<string>"))
    return _explode_accepted(r, parse_item_tokens(tokens))


def plain_decimal(c: Column) -> Column:
    """Decimal text without trailing zeros after the point and without a bare point."""
    s = c.cast("string")
    return F.when(F.instr(s, ".") > 0, F.regexp_replace(F.regexp_replace(s, "0+$", ""), r"\.$", "")).otherwise(s)


def export_item_text(items: DataFrame) -> DataFrame:
    """Each invoice's lines as editable text: 'description | quantity | price' per line, in line order."""
    line = F.concat_ws(" | ", F.col("item_description"), F.col("quantity").cast("string"), plain_decimal(F.col("unit_price")))
    per = items.groupBy("invoice_id").agg(F.array_sort(F.collect_list(F.struct("line_no", line.alias("t")))).alias("__l"))
    return per.select(
        "invoice_id", F.array_join(F.transform("__l", lambda x: x["t"]), "\n").alias("item_text"),
        F.size("__l").cast("int").alias("line_count"),
    )


EXPORT_ITEM_TEXT_SQL = r"""
SELECT invoice_id,
  string_agg(item_description || ' | ' || CAST(quantity AS VARCHAR) || ' | ' ||
     regexp_replace(regexp_replace(CAST(unit_price AS VARCHAR), '0+$', ''), '\.$', ''), chr(10)
     ORDER BY line_no, item_description, quantity, unit_price) AS item_text,
  CAST(count(*) AS INTEGER) AS line_count
FROM invoice_items GROUP BY invoice_id
"""
