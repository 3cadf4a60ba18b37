"""Personal data in texts, found by weak supervision with column functions only.

Addresses and numbers that keep to a strict form are certain finds.  Texts
also hold looser ones: an e-mail address written with "(at)", a phone number
without a plus sign, or a card number that runs into the number after it.
Four labelers vote on each loose candidate: its form, a gazetteer of known
domains, prefixes and country codes, the words around it, and whether it
stands alone.  Expectation-maximisation estimates from how the votes agree how
reliable each labeler is, which gives every candidate a probability.  A naive
Bayes classifier is trained on those probabilities, over features of the span
and its surroundings, and decides which candidates are added.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.llm.text import let
from lotwise.session import written

KINDS = ("email", "ip", "card", "phone")
# Strict forms.  Possessive repeats, and starts only where a run of characters
# starts, find the same matches in linear time and without deep recursion.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?:(?<![\p{L}\p{N}._%+-])|\G)[\p{L}\p{N}._%+-]++(?:@|\x20?[(\[]at[)\]]\x20?)[\p{L}\p{N}-]++"
    r"(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[\p{L}\p{N}-]++)++",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?[0-9])|(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])",
    "card": r"(?<![0-9])[0-9]{4}([\x20-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{1,7}(?![0-9])",
    "phone": r"(?:\+[0-9]{1,3}[\x20.-]?|(?<![0-9+(]|[0-9)][\x20.-]))(?:\([0-9]{2,4}\)|[0-9]{2,4})[\x20.-]?[0-9]{3,4}[\x20.-][0-9]{3,4}(?!\.?[0-9])",
}
# What a text must contain to be searched for a kind at all.
NEEDED = {"email": r"@|[(\[]at[)\]]", "ip": r"[0-9][.:]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]|[0-9][\x20.)-]"}

# Gazetteer: top-level domains, first digits of card issuers and country calling codes.
KNOWN = {
    "email": r"(?i)\b(?:com|org|net|edu|gov|info|io|eu|uk|us|ca|au|in|cn|jp|br|mx|de|at|ch|fr|be|es|it|nl|pl|se)$",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|3[068]|6)",
    "phone": r"^\+(?:1|7|20|27|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
}# Addresses that name no single machine.
RESERVED = r"^(?:0|127|255|2[2-4][0-9])\."

# Words near a span that name its kind, in English, German, French and Spanish, and words for other numbers.
NAMED = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write|kontakt|courriel|correo)\b",
    "ip": r"(?i)\b(?:ip|host|server|client|address|adresse|dirección)\b",
    "card": r"(?i)\b(?:card|credit|debit|visa|mastercard|kreditkarte|carte|tarjeta)\b",
    "phone": r"(?i)\b(?:phone|tel|call|fax|mobile|telefon|anruf|téléphone|teléfono|móvil)\b",
}
OTHERWISE = r"(?i)\b(?:version|release|build|isbn|order|invoice|serial|token|key|hash|rechnung|facture|factura)\b"

# Characters around a span that labelers and features may look at.
BEFORE, AFTER = 48, 24
LABELERS = 4
# Rounds of expectation-maximisation; the votes form at most 81 patterns for a kind.
ROUNDS = 25
# What a labeler's share of yes votes on personal and on other spans is taken to be, and the votes that belief is worth.
YES_IF_PERSONAL, YES_IF_OTHER, BELIEF = 0.8, 0.2, 10.0
# Buckets for the values of one feature, which bound the classifier's table.
BUCKETS = 1024


def _found(text: Column, kind: str, strict: bool) -> Column:
    """Matches in order, each with its text, the length of the gap before it and what surrounds it."""
    pattern = (STRICT if strict else LOOSE)[kind]
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def described(gaps: Column) -> Column:
        return F.transform(matches, lambda match, i: F.struct(
            F.lit(KINDS.index(kind)).alias("kind"), F.lit(strict).alias("strict"), i.alias("nr"), F.length(F.get(gaps, i)).alias("gap"),
            match.alias("found"), F.right(F.get(gaps, i), F.lit(BEFORE)).alias("before"), F.left(F.get(gaps, i + 1), F.lit(AFTER)).alias("after"),
        ))

    return F.when(F.rlike(text, F.lit(NEEDED[kind])), let(F.split(text, pattern, -1), described))


def _by_kind(options: dict[str, Column]) -> Column:
    """The option of the row's kind."""
    return reduce(lambda chain, kind: chain.when(F.col("kind") == KINDS.index(kind), options[kind]), options, F)


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """True if the check digit of a card number is right."""
    doubled = F.transform(
        F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), F.lit(0)),
        lambda digit, i: F.when(i % 2 == 0, digit.cast("int")).otherwise(digit.cast("int") * 2 - F.when(digit >= "5", 9).otherwise(0)),
    )
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid() -> dict[str, Column]:
    """Tests that a match of a strict form still has to pass."""
    digits = _digits(F.col("found"))
    # Digits are compared as text, so that parts of any length are right.
    up_to_255 = lambda part: (F.length(part) <= 3) & (F.lpad(part, 3, "0") <= "255")
    return {
        "email": F.lit(True), "ip": F.forall(F.split("found", r"\."), lambda part: up_to_255(F.ltrim(part, F.lit("0")))),
        "card": F.length(digits).between(13, 19) & F.when(F.length(digits) <= 19, _luhn(digits)).otherwise(False),
        "phone": F.length(digits).between(9, 15),
    }


def _votes() -> Column:
    """Each labeler's vote on a candidate: 1 for personal data, -1 against, 0 for none."""
    sure = lambda test: F.when(test, 1).otherwise(-1)
    # A loose form speaks neither for nor against; a wrong check digit or range does.
    strict = lambda kind, valid: F.when(F.rlike("found", F.lit(f"^(?:{STRICT[kind]})$")), F.when(valid, 1).otherwise(-1)).otherwise(0)
    known = {kind: sure(F.rlike("found", F.lit(pattern))) for kind, pattern in KNOWN.items()}
    near = F.concat_ws(" ", "before", "after")
    context = F.when(F.rlike(near, F.lit(OTHERWISE)), -1)
    alone = ~F.rlike("before", F.lit(r"[\p{L}\p{N}=/_#]$")) & ~F.rlike("after", F.lit(r"^[\p{L}\p{N}=/_#]"))
    return F.array(
        _by_kind({kind: strict(kind, valid) for kind, valid in _valid().items()}),
        _by_kind(known | {"ip": F.when(F.rlike("found", F.lit(RESERVED)), -1).otherwise(0), "phone": F.when(F.startswith("found", F.lit("+")), known["phone"]).otherwise(0)}),
        F.when(_by_kind({kind: F.rlike(near, F.lit(named)) for kind, named in NAMED.items()}), 1).otherwise(F.coalesce(context, F.lit(0))),
        sure(alone),
    )


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def _chance(votes: Column, model: Column) -> Column:
    """Probability of personal data, given the votes and the labelers' reliabilities."""
    told = F.zip_with(votes, model["rates"], lambda vote, rate: F.when(vote == 1, F.ln(rate["personal"] / rate["other"]))
                      .when(vote == -1, F.ln((1 - rate["personal"]) / (1 - rate["other"]))).otherwise(0.0))
    return 1 / (1 + F.exp(-(F.ln(model["share"] / (1 - model["share"])) + _sum(told))))


def reliabilities(patterns: Column) -> Column:
    """Expectation-maximisation over ``patterns``, an array of votes and how many candidates gave them.

    Returns the share of personal data, and for each labeler how often it says yes to personal and to other spans.
    """
    rate = lambda yes, no: F.struct(yes.alias("personal"), no.alias("other"))
    model = lambda share, rates: F.struct(share.alias("share"), rates.alias("rates"))
    start = model(F.lit(0.5), F.array_repeat(rate(F.lit(YES_IF_PERSONAL), F.lit(YES_IF_OTHER)), LABELERS))

    def improved(weighed: Column) -> Column:
        def share_of_yes(labeler: Column, weight: str, belief: float) -> Column:
            told = lambda test: _sum(F.transform(weighed, lambda p: F.when(test(F.get(p["votes"], labeler)), p[weight]).otherwise(0.0)))
            return (told(lambda vote: vote == 1) + belief * BELIEF) / (told(lambda vote: vote != 0) + BELIEF)

        personal, other = _sum(weighed["personal"]), _sum(weighed["other"])
        rates = F.transform(F.sequence(F.lit(0), F.lit(LABELERS - 1)), lambda i: rate(
            share_of_yes(i, "personal", YES_IF_PERSONAL), share_of_yes(i, "other", YES_IF_OTHER)))
        return model((personal + 1) / (personal + other + 2), rates)

    def step(current: Column, _: Column) -> Column:
        weighed = F.transform(patterns, lambda p: let(_chance(p["votes"], current), lambda chance: F.struct(
            p["votes"].alias("votes"), (p["n"] * chance).alias("personal"), (p["n"] * (1 - chance)).alias("other"))))
        return let(weighed, improved)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step)


def _features() -> Column:
    """What the classifier sees of a candidate, as bucket numbers; each feature has buckets of its own."""
    shape = F.regexp_replace(F.regexp_replace("found", "[0-9]", "9"), r"\p{L}+", "a")
    values = [
        shape, F.length("found").cast("string"), F.left("found", F.lit(2)), F.lower(F.regexp_extract("before", r"(\S*)\s*$", 1)),
        F.right("before", F.lit(1)), F.left("after", F.lit(1)),
    ]
    return F.array(*[F.lit(i * BUCKETS) + F.pmod(F.xxhash64(value), F.lit(BUCKETS)) for i, value in enumerate(values)])


def _classified(candidates: DataFrame) -> DataFrame:
    """``row``, ``kind``, ``start`` and ``stop`` of the candidates that the trained classifier takes for personal data."""
    patterns = candidates.groupBy("kind", "votes").agg(F.count("*").alias("n"))
    models = patterns.groupBy("kind").agg(reliabilities(F.collect_list(F.struct("votes", "n"))).alias("model"))
    # One model for each of four kinds, and a bounded number of buckets.
    judged = candidates.join(F.broadcast(models), "kind").withColumn("chance", _chance(F.col("votes"), F.col("model")))
    seen = judged.select("kind", "chance", F.explode("features").alias("feature"))
    counts = seen.groupBy("kind", "feature").agg(F.sum("chance").alias("personal"), F.sum(1 - F.col("chance")).alias("other"))
    totals = judged.groupBy("kind").agg(F.sum("chance").alias("all_personal"), F.sum(1 - F.col("chance")).alias("all_other"))
    share = (F.col("all_personal") + 1) / (F.col("all_personal") + F.col("all_other") + 2)
    prior = F.ln(share / (1 - share))
    # Each feature counts as seen once more, as often with personal data as any other, so that a rare one says little.
    weight = F.ln((F.col("personal") + share) / (F.col("other") + 1 - share)) - prior
    weights = counts.join(F.broadcast(totals), "kind").select("kind", "feature", weight.alias("weight"), prior.alias("prior"))
    features = candidates.select("row", "kind", "start", "stop", F.explode("features").alias("feature"))
    scored = features.join(F.broadcast(weights), ["kind", "feature"]).groupBy("row", "kind", "start", "stop")
    return scored.agg((F.sum("weight") + F.max("prior")).alias("odds")).where("odds > 0").drop("odds")


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every text.

    Returns ``id`` and ``spans``, one row for each input row: an array of
    ``kind`` (0 to 3, as in ``KINDS``), ``start``, ``stop`` (characters, end exclusive)
    and ``strict``, in that order.  Strict finds are the matches of the
    strict forms that pass their tests; the others were added by the
    classifier and overlap no strict find.  NULL and empty texts have none.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    found = [F.coalesce(_found(text, kind, strict), F.expr("array()")) for kind in KINDS for strict in (True, False)]
    rows = written(docs.select(F.col(id_column).alias("id"), F.monotonically_increasing_id().alias("row"), F.concat(*found).alias("found")), "matches")
    matches = rows.select("row", F.explode("found").alias("match")).select("row", "match.*")
    # A match starts after all gaps and matches before it.
    before = Window.partitionBy("row", "kind", "strict").orderBy("nr")
    size = F.length("found")
    placed = matches.withColumn("stop", F.sum(F.col("gap") + size).over(before)).withColumn("start", F.col("stop") - size)
    spans = written(placed.where(~F.col("strict") | _by_kind(_valid())).drop("nr", "gap"), "spans")

    sure = spans.where("strict").select("row", "kind", "start", "stop", "strict")
    loose = spans.where("not strict").select("row", "kind", "start", "stop", _votes().alias("votes"), _features().alias("features"))
    added = _classified(written(loose, "candidates")).withColumn("strict", F.lit(False))
    every = sure.unionByName(added.select(*sure.columns))
    # A span overlaps an earlier one that stops after its start, or a later one that starts before its stop.
    # Both look back along an order of their own: frames that look ahead cost the square of a text's spans.
    place = ("start", F.desc("strict"), F.desc("stop"), "kind")
    back = (F.desc("start"), "strict", "stop", F.desc("kind"))
    passed = [Window.partitionBy("row").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1) for order in (place, back)]
    every = every.withColumn("taken", F.max(F.when(F.col("strict"), F.col("stop"))).over(passed[0]))
    every = every.withColumn("next", F.min(F.when(F.col("strict"), F.col("start"))).over(passed[1]))
    free = (F.coalesce("taken", F.lit(0)) <= F.col("start")) & (F.coalesce("next", F.col("stop")) >= F.col("stop"))
    kept = every.where(F.col("strict") | free)
    by_row = kept.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("kind", "start", "stop", "strict"))).alias("spans"))
    return rows.select("row", "id").join(by_row, "row", "left").select("id", F.coalesce("spans", F.array().cast(by_row.schema["spans"].dataType)).alias("spans"))


def described(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["stop"].cast("string"))), ",")
