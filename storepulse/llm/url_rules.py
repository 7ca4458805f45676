"""Allow and block rules for URLs, by a sorted sweep over nested intervals.

A rule names a host and a path prefix; it fits the host and its subdomains.
Its canonical key, the host's labels in reverse and then the path, makes the
addresses that it fits on one host level an interval of the sort order, and
such intervals nest or stay apart.  Rule starts, rule ends and addresses are
sorted together; a start puts its rule on top of the stack of open rules, an
end uncovers the rule around it, and an address takes what is on top then.

Each address is swept once, however many pages share it.  The sort is cut into
ranges that are swept in parallel; what is on top at the end of one range is
handed to the next through one row per range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.llm.common import stored

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Sorts after every character that a URL can hold.
_END = "\U0010ffff"


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _UPPER.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _reversed(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def _key(host: Column, path: Column) -> Column:
    return F.concat(_reversed(host), F.lit("/"), path)


def _boundaries(rules: DataFrame) -> DataFrame:
    """Rows (key, top): from this key on, ``top`` is the innermost open rule."""
    rules = (
        rules.select(F.translate(F.coalesce("host", F.lit("")), _UPPER, _UPPER.lower()).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
        .groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
        .withColumn("rule", F.struct(F.length(F.concat("host", "path")).alias("size"), "host", "path", "verdict"))
    )
    starts = rules.select(_key(F.col("host"), F.col("path")).alias("key"), F.col("rule").alias("top"))
    # The rule around another one has the same host and a shorter path that begins it.
    shorter = F.expr("CASE WHEN length(path) > 0 THEN transform(sequence(0, length(path) - 1), n -> left(path, n)) ELSE array() END")
    around = (
        rules.select("host", "path", F.explode(shorter).alias("outer"))
        .join(rules.select("host", F.col("path").alias("outer"), "rule"), ["host", "outer"])
        .groupBy("host", "path").agg(F.max("rule").alias("top"))
    )
    ends = rules.select("host", "path").join(around, ["host", "path"], "left").select(
        F.concat(_key(F.col("host"), F.col("path")), F.lit(_END)).alias("key"), "top"
    )
    return starts.unionByName(ends)


def _sweep(addresses: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Each address (host, path, key) with the rule on top at its key, if any."""
    marks = boundaries.select("key", F.lit(0).alias("kind"), F.struct("top").alias("mark"), F.lit(None).cast("string").alias("host"), F.lit(None).cast("string").alias("path"))
    rows = addresses.select("key", F.lit(1).alias("kind"), F.lit(None).cast(marks.schema["mark"].dataType).alias("mark"), "host", "path")
    ordered = stored(marks.unionByName(rows).orderBy("key", "kind").withColumn("part", F.spark_partition_id()), "url-sweep")
    handed = ordered.where("kind = 0").groupBy("part").agg(F.max_by("mark", "key").alias("mark"))
    parts = ordered.select("part").distinct().join(handed, "part", "left")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.last("mark", ignorenulls=True).over(earlier).alias("before"))
    so_far = Window.partitionBy("part").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    return (
        ordered.withColumn("mark", F.last("mark", ignorenulls=True).over(so_far))
        .where("kind = 1")
        .join(parts, "part")
        .select("host", "path", F.coalesce("mark", "before")["top"].alias("rule"))
        .where("rule IS NOT NULL")
    )


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The verdict of the longest fitting rule for each page.

    ``pages`` needs page_id and url, ``rules`` host, path and verdict (allow or
    block).  Returns page_id, host, path, rule (host and path of the rule, else
    null) and verdict (``default`` without a rule), one row per input row.  Of
    equally long rules the one whose host sorts last wins; a rule given both
    ways blocks.  A null URL or one without ``://`` has an empty host and path.
    """
    urls = stored(pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")), "urls")
    addresses = urls.select("host", "path").distinct()
    labels = F.split("host", r"\.")
    levels = addresses.select("host", "path", F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, n, F.size(labels)), "."))).alias("level"))
    named = rules.select(F.translate(F.coalesce("host", F.lit("")), _UPPER, _UPPER.lower()).alias("level")).distinct()
    levels = levels.join(named, "level", "left_semi").withColumn("key", _key(F.col("level"), F.col("path")))
    found = _sweep(levels, _boundaries(rules)).groupBy("host", "path").agg(F.max("rule").alias("rule"))
    return urls.join(found, ["host", "path"], "left").select(
        "page_id", "host", "path",
        F.concat("rule.host", "rule.path").alias("rule"),
        F.coalesce("rule.verdict", F.lit(default)).alias("verdict"),
    )
