"""URL filters: allow or block pages by rules and a blocklist, without joining the pages to either.

Rules and blocked domains become keys, and each URL yields the few keys that could apply to it: a suffix of its
host with a prefix of its path, in the shapes that the lists use. A Bloom filter cascade built over all keys of the
corpus then answers exactly, as part of the scan. Everything is a built-in expression.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wingledger.llm.bloom import MAX_BITS
from wingledger.llm.bloom_cascade import Cascade
from wingledger.llm.words import lower_ascii, null_to_empty
from wingledger.operators.frames import with_computed

ALLOW, BLOCK = "allow", "block"

_LISTED = "listed"
_URL = r"://([^/?#]*)([^?#]*)"
_RULE_SHAPES_SCHEMA = "array<struct<kind: string, labels: int, path_length: int>>"


def url_host(url: Column | str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z in lower case; else empty."""
    return lower_ascii(F.regexp_extract(null_to_empty(url), _URL, 1))


def url_path(url: Column | str) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(null_to_empty(url), _URL, 2)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, blocklist: DataFrame, max_bits: int = MAX_BITS
) -> DataFrame:
    """Per row of ``pages``: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``listed``.

    A rule (``verdict``, ``host``, ``path``) fits its host and all subdomains where the URL's path starts with its
    own. The longest rule that fits decides, and of equally long ones a blocking one. Where none fits, a page is
    blocked if it is ``listed``: its host, without user, port or final dot, is under a ``domain`` of ``blocklist``.

    A null URL, or one without ``://``, has an empty host and path and is allowed. URLs may be of any length, and
    rows repeated or without ID. List entries without a host or a known verdict are ignored, and a null path fits
    all paths. Any table may be empty, and other columns are ignored. ``pages`` is read twice and must not change.
    """
    ruled = rules.filter(F.col("verdict").isin(ALLOW, BLOCK)).select(
        "verdict", "host", null_to_empty("path")
    )
    entries = ruled.union(blocklist.select(F.lit(_LISTED), "domain", F.lit(""))).toDF(
        "kind", "host", "path"
    )
    entries = entries.filter(F.col("host") != "").withColumn(
        "host", lower_ascii(F.col("host"))
    )

    urls = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    urls = with_computed(
        urls,
        "candidates",
        _candidates(F.col("host"), F.col("path"), _rule_shapes(entries)),
    )
    universe = urls.select(F.explode("candidates").alias("entry")).select(
        _key(F.col("entry")).alias("key")
    )
    cascade = Cascade.build(
        entries.select(_key(F.struct("kind", "host", "path")).alias("key")),
        universe,
        max_bits,
    )

    fitting = F.col("fitting")
    urls = with_computed(
        urls,
        "fitting",
        F.filter("candidates", lambda entry: cascade.contains(_key(entry))),
    )
    longest = F.array_max(
        F.transform(
            F.filter(fitting, lambda entry: entry["kind"] != _LISTED), _rule_rank
        )
    )
    listed = F.exists(fitting, lambda entry: entry["kind"] == _LISTED)
    verdict = F.coalesce(longest["kind"], F.when(listed, BLOCK).otherwise(ALLOW))
    return urls.select(
        "page_id",
        "host",
        "path",
        longest["rule"].alias("rule"),
        verdict.alias("verdict"),
        listed.alias("listed"),
    )


def _rule_shapes(entries: DataFrame) -> Column:
    """The combinations of kind, host labels and path length in use: a handful, however long the lists are."""
    shapes = (
        entries.select("kind", F.size(F.split("host", r"\.")), F.length("path"))
        .distinct()
        .collect()
    )
    return F.array(
        [F.struct([F.lit(value) for value in shape]) for shape in sorted(shapes)]
    ).cast(_RULE_SHAPES_SCHEMA)


def _candidates(host: Column, path: Column, shapes: Column) -> Column:
    bare_host = F.regexp_replace(
        F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", ""
    )

    def candidate(shape: Column) -> Column:
        name = F.when(shape["kind"] == _LISTED, bare_host).otherwise(host)
        suffix = F.call_function("substring_index", name, F.lit("."), -shape["labels"])
        prefix = F.substring(path, F.lit(1), shape["path_length"])
        return F.struct(
            shape["kind"].alias("kind"), suffix.alias("host"), prefix.alias("path")
        )

    return F.transform(shapes, candidate)


def _key(entry: Column) -> Column:
    """Neither a URL's host nor its path can have a ``#``."""
    return F.concat_ws("#", entry["kind"], entry["host"], entry["path"])


def _rule_rank(entry: Column) -> Column:
    rule = F.concat(entry["host"], entry["path"])
    return F.struct(
        F.length(rule).alias("length"), entry["kind"].alias("kind"), rule.alias("rule")
    )
