"""Personal data in texts: patterns propose spans, checksums confirm them, context words adjust the score.

Everything is a built-in column expression.  The patterns match what plainer
forms would, but take runs of characters whole, so long texts cost linear time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landlens.sources.tables import load


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: what a text must contain, the pattern, its score and words that raise it."""

    name: str
    hint: str
    pattern: str
    score: float
    context: str


#: Countries by the length of their account numbers (IBAN).
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST", 26: "DZ|IR|IS|TR", 27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}


def account_pattern() -> str:
    """Account numbers in groups of four, as long as their country has them, so that words and numbers after them stay outside."""
    forms = (
        rf"(?:{countries})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{length // 4 - 1}}}" + (rf"\x20?[A-Z0-9]{{{length % 4}}}" if length % 4 else "")
        for length, countries in ACCOUNT_LENGTHS.items()
    )
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(forms)})(?![A-Za-z0-9])"


KINDS = [
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.9, "mail|contact|write"),
    Kind("ip", ".", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.6, "ip|address|host|server|login"),
    Kind("card", "", r"(?<![0-9])[0-9](?:[\x20-]?+[0-9])++", 0.9, "card|visa|master|credit|pay"),
    Kind("phone", "+", r"\+[0-9][\x20().0-9-]+[0-9]", 0.7, "phone|tel|call|mobile|fax"),
    Kind("iban", "", account_pattern(), 0.8, "iban|account|bank|transfer"),
    Kind("national_id", "-", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.3, "ssn|social security|tax|national id|passport"),
]

#: Kinds whose confirmed spans are always kept; others need the score below.
ALWAYS = ("email", "ip", "card", "phone")
LEAST_SCORE = 0.5

#: Characters before a span in which context words count, and what they add.
CONTEXT_LENGTH = 40
CONTEXT_SCORE = 0.3

SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"
_FOUND = "array<struct<start:int,end:int,match:string>>"


def located(text: Column, matches: Column, pattern: str) -> Column:
    """Give all ``matches`` of a pattern their positions in code points, from the text between them."""
    pairs = F.zip_with(
        matches, F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches)),
        lambda match, gap: F.struct(F.length(gap).alias("gap"), match.alias("match")),
    )

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["gap"]
        end = start + F.length(pair["match"])
        one = F.array(F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("match")))
        return F.struct(end.alias("at"), F.concat(state["found"], one).cast(_FOUND).alias("found"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast(_FOUND).alias("found"))
    return F.aggregate(pairs, begin, add, lambda state: state["found"])


def luhn_valid(digits: Column) -> Column:
    """Whether the last digit is the Luhn checksum of the others."""

    def add(total: Column, at: Column) -> Column:
        digit = F.substring(F.reverse(digits), at, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(at % 2 == 1, digit).otherwise(twice - F.when(twice > 9, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def mod97_valid(account: Column) -> Column:
    """Whether an account number leaves 1 when divided by 97, its first four characters moved last and letters as 10 to 35."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))

    def add(rest: Column, at: Column) -> Column:
        code = F.ascii(F.substring(moved, at, F.lit(1)))
        return F.when(code >= 65, rest * 100 + code - 55).otherwise(rest * 10 + code - 48) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), add) == 1


def confirmed(kind: str, match: Column) -> Column:
    """Whether a match passes its kind's numeric rule or checksum."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), luhn_valid(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    if kind == "iban":
        return mod97_valid(match)
    return F.lit(True)


def with_spans(documents: DataFrame, text_column: str = "text", into: str = "spans") -> DataFrame:
    """Add the personal data of each text: ``kind``, ``start``, ``end`` (exclusive, in code points) and ``score``.

    Spans are in order of kind, as in ``KINDS``, then start.  Matches of a kind
    do not overlap; one that its rule or checksum refuses is dropped.  Null and
    empty texts have no spans.  Every row is kept with its other columns, so
    repeated rows and an empty table need no care.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    own = {kind.name: f"_{into}_{kind.name}" for kind in KINDS}
    none = F.array().cast("array<string>")

    def proposals(kind: Kind) -> Column:
        matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
        return F.when(F.contains(text, F.lit(kind.hint)), matches).otherwise(none) if kind.hint else matches

    def spans(kind: Kind) -> Column:
        matches = F.col(own[kind.name])

        def span(found: Column) -> Column:
            near = F.least(found["start"], F.lit(CONTEXT_LENGTH))
            before = F.lower(F.substring(text, found["start"] + 1 - near, near))
            score = F.lit(kind.score) + F.when(before.rlike(kind.context), CONTEXT_SCORE).otherwise(0.0)
            return F.struct(F.lit(kind.name).alias("kind"), found["start"].alias("start"), found["end"].alias("end"), F.least(score, F.lit(1.0)).alias("score"))

        sure = F.filter(located(text, matches, kind.pattern), lambda found: confirmed(kind.name, found["match"]))
        scored = F.transform(sure, span)
        if kind.name not in ALWAYS:
            scored = F.filter(scored, lambda s: s["score"] >= LEAST_SCORE)
        return F.when(F.size(matches) > 0, scored.cast(SPANS)).otherwise(F.array().cast(SPANS))

    return (
        documents.withColumns({own[kind.name]: proposals(kind) for kind in KINDS})
        .withColumn(into, F.concat(*map(spans, KINDS)))
        .drop(*own.values())
    )


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans are covered together."""

    def add(state: Column, span: Column) -> Column:
        at = state["at"]
        between = F.substring(text, at + 1, F.greatest(span["start"] - at, F.lit(0)))
        label = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.struct(
            F.greatest(at, span["end"]).alias("at"),
            F.when(span["end"] > at, F.concat(state["out"], between, label)).otherwise(state["out"]).alias("out"),
        )

    in_order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    rest = lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(in_order, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), add, rest)).otherwise(text)


def listed(spans: Column) -> Column:
    """Spans as comma-joined ``kind:start:end``."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find personal data in every document: counts by kind, all spans, and a digest of those of the four basic kinds."""
    documents = load(spark, tables_dir, "documents").select("doc_id", "text")
    found = with_spans(documents).select("doc_id", "spans")
    of_kind = lambda name: F.size(F.filter("spans", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")
    basic = F.filter("spans", lambda s: s["kind"].isin(*ALWAYS))
    return found.select("doc_id", *map(of_kind, ALWAYS), F.sha2(listed(basic), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
