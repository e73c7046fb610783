"""Allow or block URLs: by rules, and beyond them by boosted trees on lexical features."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landlens.llm.files import stored
from landlens.operators.joins import checked_broadcast
from landlens.sources.tables import load

#: Rules as (host and path prefix, verdict); a rule holds for its host and all subdomains.
RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]

#: Labelled URLs to fit the trees to, about so many; statistics count all of them.
SAMPLE_URLS = 20_000

#: Parts of a URL whose blocked URLs are counted, and the columns that name them.
PARTS = {"domain": ["domain"], "folder": ["folder"], "suffix": ["domain", "folder"]}

#: What may be known of a new URL's parts. Every example is learnt in each of these ways.
KNOWN_PARTS = [["domain", "folder", "suffix"], ["domain", "folder"], ["domain"], ["folder"], []]

FEATURES = [
    "url_length", "host_length", "path_length", "host_depth", "path_depth", "digit_ratio", "hyphens",
    "entropy", "n_parameters", "query_length", "has_fragment",
    *(f"{part}_{feature}" for part in PARTS for feature in ("blocked", "seen")),
]


def host_of(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null."""

    def fits(rule: str) -> Column:
        name, slash, start = rule.partition("/")
        return ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(slash + start))

    ordered = sorted(rules, key=lambda rule: (-len(rule[0]), rule[0]))
    return F.coalesce(
        *(F.when(fits(rule), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))) for rule, verdict in ordered)
    )


def entropy(text: Column) -> Column:
    """Shannon entropy of a text's characters, in bits."""
    length = F.length(text)

    def part(character: Column) -> Column:
        share = (length - F.length(F.replace(text, character, F.lit("")))) / length
        return -share * F.log2(share)

    return F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), lambda total, c: total + F.when(c != "", part(c)).otherwise(0.0))


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add the features that a URL has by itself to ``url``, ``host`` and ``path``."""
    url = F.coalesce("url", F.lit(""))
    count = lambda pattern, text=url: F.regexp_count(text, F.lit(pattern)).cast("double")
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    return urls.withColumns(
        {
            "url_length": F.length(url).cast("double"),
            "host_length": F.length("host").cast("double"),
            "path_length": F.length("path").cast("double"),
            "host_depth": count(r"\.", F.col("host")),
            "path_depth": count("/", F.col("path")),
            "digit_ratio": count("[0-9]") / F.greatest(F.length(url), F.lit(1)),
            "hyphens": count("-", F.col("host")),
            "entropy": entropy(url),
            "n_parameters": count("[^&]+", query),
            "query_length": F.length(query).cast("double"),
            "has_fragment": F.contains(url, F.lit("#")).cast("double"),
        }
    )


def with_parts(urls: DataFrame) -> DataFrame:
    """Add the top-level ``domain`` and the first ``folder`` to ``host`` and ``path``."""
    return urls.withColumns({"domain": F.substring_index("host", ".", -1), "folder": F.regexp_extract("path", "^/([^/]*)/", 1)})


def suffix_counts(labelled: DataFrame) -> DataFrame:
    """How many URLs of each ``domain`` and ``folder`` were ``blocked`` and ``seen``, by ``half``."""
    return labelled.groupBy("domain", "folder", "half").agg(F.sum("label").alias("blocked"), F.count("*").cast("double").alias("seen"))


def with_shares(urls: DataFrame, counts: DataFrame, known: Column) -> DataFrame:
    """Add how often each part of a URL was blocked and seen; parts that are not in ``known`` count as new.

    ``counts`` has ``blocked`` and ``seen`` by ``domain`` and ``folder``.  If the
    suffix is to be new, its URLs are left out of the other parts' counts too.
    """
    for part, names in reversed(PARTS.items()):
        own = counts.groupBy(*names).agg(F.sum("blocked").alias(f"_{part}_blocked"), F.sum("seen").alias(f"_{part}_seen"))
        urls = urls.join(checked_broadcast(own), names, "left")
    count = lambda name: F.coalesce(name, F.lit(0.0))
    shares = {}
    for part in PARTS:
        blocked, seen = (
            F.when(F.array_contains(known, part), count(f"_{part}_{n}") - F.when(F.array_contains(known, "suffix"), 0.0).otherwise(count(f"_suffix_{n}")))
            .otherwise(0.0) for n in ("blocked", "seen")
        )
        shares |= {f"{part}_blocked": (blocked + 1) / (seen + 2), f"{part}_seen": F.log1p(seen)}
    return urls.withColumns(shares).drop(*(f"_{part}_{n}" for part in PARTS for n in ("blocked", "seen")))


def learn(labelled: DataFrame) -> Callable[[DataFrame], DataFrame] | None:
    """Fit trees to ``url``, ``host``, ``path`` and ``label`` (1 for blocked), or return None if all labels are alike.

    The result adds ``p_block`` to rows of ``url``, ``host`` and ``path``.  The
    URLs are halved by a hash, and the examples of each half take the statistics
    of their parts from the other, so none meets its own label there.  Rules often
    cover a whole domain or folder, and the URLs left to judge then lie in
    others.  So the trees see each example also as if some of its parts were new.
    """
    half = F.pmod(F.xxhash64("url", F.lit("half")), F.lit(2))
    labelled = with_parts(labelled.distinct()).withColumn("half", half)
    counts = stored(suffix_counts(labelled), "url-suffixes")
    total = counts.agg(F.sum("seen").alias("seen"), F.sum("blocked").alias("blocked")).first()
    if not total.seen or total.blocked in (0, total.seen):
        return None
    chosen = F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < SAMPLE_URLS / total.seen * 1_000_000
    sample = stored(lexical_features(labelled.filter(chosen)), "labelled-urls")
    ways = F.explode(F.array(*(F.array(*map(F.lit, parts)).cast("array<string>") for parts in KNOWN_PARTS)))
    first, second = (
        with_shares(sample.filter(F.col("half") == own).withColumn("known", ways), counts.filter(F.col("half") != own), F.col("known")) for own in (0, 1)
    )
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    examples = assembler.transform(first.unionByName(second)).select("features", "label").cache()
    trees = GBTClassifier(maxIter=10, maxDepth=4, seed=7).fit(examples)
    examples.unpersist()

    def score(urls: DataFrame) -> DataFrame:
        shares = with_shares(lexical_features(with_parts(urls)), counts, F.array(*map(F.lit, PARTS)))
        return PipelineModel([assembler, trees]).transform(shares).withColumn("p_block", vector_to_array("probability")[1])

    return score


def judge(pages: DataFrame, rules: list[tuple[str, str]] = RULES, key: str = "page_id") -> DataFrame:
    """Judge the ``url`` of every row.

    Returns ``key``, ``host``, ``path``, ``rule``, ``verdict`` (allow or block)
    and ``p_block``, the trees' probability where no rule fits.  The trees learn
    from the URLs on which rules have ruled (``learn``).  If the rules label fewer
    than two kinds of URL, there is nothing to learn and the rest is allowed.

    Null URLs and those without ``://`` have an empty host and path and no rule.
    Repeated rows are judged alike, an empty table gives no rows, and other
    columns are ignored.
    """
    judged = (
        pages.select(F.col(key).alias("key"), F.col("url").cast("string").alias("url"))
        .withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
        .withColumn("by_rule", matching_rule(F.col("host"), F.col("path"), rules))
    )
    score = learn(judged.filter("by_rule is not null").select("url", "host", "path", (F.col("by_rule.verdict") == "block").cast("double").alias("label")))
    known = judged.withColumns({"rule": F.col("by_rule.rule"), "verdict": F.col("by_rule.verdict")})
    columns = [F.col("key").alias(key), "host", "path", "rule"]
    if score is None:
        return known.select(*columns, F.coalesce("verdict", F.lit("allow")).alias("verdict"), F.lit(None).cast("double").alias("p_block"))

    # Only URLs without a rule need the trees; the features of others are not computed.
    scored = score(known.withColumn("url", F.when(F.col("verdict").isNull(), F.col("url"))))
    p_block = F.when(F.col("verdict").isNull(), F.col("p_block"))
    return scored.select(
        *columns, F.coalesce("verdict", F.when(p_block > 0.5, "block").otherwise("allow")).alias("verdict"), p_block.alias("p_block")
    )


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the URL of every page."""
    return judge(load(spark, tables_dir, "pages"))
