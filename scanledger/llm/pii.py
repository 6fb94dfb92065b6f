"""Find personal data and secrets in texts, with Spark expressions only.

E-mail addresses, IP addresses, card numbers and phone numbers have fixed patterns and checks.
Secrets (access tokens, keys) have none, so they are learned by weak supervision: every long
string of letters and digits is a candidate, on which four labelers vote or abstain. Expectation
maximisation estimates from their agreement how reliable each one is, and gives every candidate a
chance to be a secret. A naive Bayes classifier trained on these chances then decides by the
candidate's own shape and surroundings. Only vote patterns and feature counts, a few dozen rows,
come to the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanledger.llm.storage import materialize

# Possessive quantifiers and the look-behinds only keep the search linear in long runs of one kind
# of character: a match starts where its run does, or where the last match ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{16,}+",
}
BASE = ["email", "ip", "card", "phone"]
# A text without this can't match; plain search is much faster than a pattern.
NEEDS = {"email": "contains(text, '@')", "phone": "contains(text, '+')"}

# Words that announce a secret.
SECRET_WORDS = ["token", "secret", "password", "passwd", "pwd", "apikey", "api_key", "access_key", "key", "auth", "bearer", "credential"]

VALID = r"""CASE kind
    WHEN 'ip' THEN forall(transform(split(value, '[.]'), p -> regexp_replace(p, '^0+(?=.)', '')), p -> length(p) <= 3 AND try_cast(p AS int) <= 255)
    WHEN 'card' THEN length(regexp_replace(value, '[^0-9]', '')) BETWEEN 13 AND 19 AND luhn_check(regexp_replace(value, '[^0-9]', ''))
    WHEN 'phone' THEN length(regexp_replace(value, '[^0-9]', '')) BETWEEN 9 AND 15
    ELSE true END"""

# Each labeler says 1 (secret), 0 (none) or -1 (abstains).
LABELERS = {
    "by_pattern": "CASE WHEN value RLIKE '^([0-9a-f]{32,}|[0-9A-F]{32,})$' THEN 1 WHEN value RLIKE '^[A-Za-z]+[-_]?[0-9]{1,4}$' THEN 0 ELSE -1 END",
    "by_word_list": f"CASE WHEN lower(before) RLIKE '(^|[^a-z])({'|'.join(SECRET_WORDS)})[^a-z0-9]*$' THEN 1 ELSE -1 END",
    "by_context": "CASE WHEN before RLIKE '[=:] ?[\"'']?$' THEN 1 WHEN before RLIKE '[@/.]$' OR after RLIKE '^[@/.][A-Za-z0-9]' THEN 0 ELSE -1 END",
    "by_words": "CASE WHEN value RLIKE '^[A-Z]?[a-z]+([-_][A-Za-z0-9]+)+$' THEN 0 WHEN length(regexp_replace(value, '[^0-9]', '')) >= 5 THEN 1 ELSE -1 END",
}
FEATURES = {
    "length": "CAST(least(length(value), 64) / 8 AS int)",
    "digits": "CAST(8 * length(regexp_replace(value, '[^0-9]', '')) / length(value) AS int)",
    "changes": "CAST(least(8 * length(regexp_replace(value, '([0-9]+|[A-Za-z]+)[-_]*', '.')) / length(value), 8) AS int)",
    "quoted": "CAST(before RLIKE '[\"'']$' AS int)",
    "assigned": "CAST(before RLIKE '[=:] ?[\"'']?$' AS int)",
}


def _matches(kind: str) -> F.Column:
    found = F.regexp_extract_all("text", F.lit(PATTERNS[kind]), F.lit(0))
    return F.when(F.expr(NEEDS.get(kind, "text <> ''")), found)


def find_matches(texts: DataFrame) -> DataFrame:
    """``texts`` with ``matches``: kind, number, value, the length of the gap before each match,
    and the characters around it."""
    found = texts.withColumns({f"_{kind}": _matches(kind) for kind in PATTERNS})
    # What lies between the matches gives their places.
    found = found.withColumns({f"_{kind}_gaps": F.when(F.size(f"_{kind}") > 0, F.split("text", pattern, -1)) for kind, pattern in PATTERNS.items()})
    lists = [F.expr(f"""coalesce(transform(_{kind}, (value, i) -> struct(
        '{kind}' AS kind, i AS number, value AS value, length(get(_{kind}_gaps, i)) AS gap,
        right(get(_{kind}_gaps, i), 24) AS before, left(get(_{kind}_gaps, i + 1), 2) AS after)), array())""") for kind in PATTERNS]
    return found.select(*texts.columns, F.concat(*lists).alias("matches")).drop("text")


def place_matches(found: DataFrame) -> DataFrame:
    """One row for each match, with start and end in code points."""
    matches = found.select("id", F.inline("matches"))
    upto = Window.partitionBy("id", "kind").orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = matches.withColumn("end", F.sum(F.col("gap") + F.length("value")).over(upto))
    return placed.withColumn("start", F.col("end") - F.length("value")).drop("gap", "number")


def learn_reliability(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """The chance of a secret for each vote pattern, given how often each pattern occurs.

    Labelers are taken to err independently. They start out as better than chance, which settles
    which of the two classes is which.
    """
    chance = {votes: 0.5 + 0.4 * (votes.count(1) - votes.count(0)) / len(votes) for votes, _ in patterns}
    for _ in range(rounds):
        total = sum(n for _, n in patterns)
        prior = (sum(n * chance[v] for v, n in patterns) + 1) / (total + 2)
        odds = {v: math.log(prior / (1 - prior)) for v, _ in patterns}
        for i in range(len(LABELERS)):
            for vote in (0, 1):  # an abstention says nothing
                yes = sum(n * chance[v] for v, n in patterns if v[i] == vote)
                no = sum(n * (1 - chance[v]) for v, n in patterns if v[i] == vote)
                all_yes = sum(n * chance[v] for v, n in patterns if v[i] >= 0)
                all_no = sum(n * (1 - chance[v]) for v, n in patterns if v[i] >= 0)
                # Before any evidence a labeler is right four times out of five.
                weight = math.log((yes + (4 if vote else 1)) / (all_yes + 5)) - math.log((no + (1 if vote else 4)) / (all_no + 5))
                odds = {v: o + weight * (v[i] == vote) for v, o in odds.items()}
        chance = {v: 1 / (1 + math.exp(-max(-30.0, min(30.0, o)))) for v, o in odds.items()}
    return chance


def find_secrets(candidates: DataFrame) -> DataFrame:
    """The candidates that the trained classifier takes for secrets."""
    spark = candidates.sparkSession
    named = candidates.withColumns({name: F.expr(e) for name, e in (LABELERS | FEATURES).items()})
    patterns = [(tuple(r)[:-1], r["n"]) for r in named.groupBy(*LABELERS).agg(F.count("*").alias("n")).collect()]
    chance = learn_reliability(patterns)
    if not chance:
        return candidates
    votes = spark.createDataFrame([(*v, c) for v, c in chance.items()], ", ".join(f"{name} int" for name in LABELERS) + ", chance double")
    pairs = F.array(*(F.struct(F.lit(name).alias("feature"), F.col(name).alias("level")) for name in FEATURES))
    sums = named.join(votes, list(LABELERS)).select("chance", F.inline(pairs)).groupBy("feature", "level").agg(F.sum("chance").alias("yes"), F.sum(1 - F.col("chance")).alias("no")).collect()
    n = sum(n for _, n in patterns)
    yes = sum(n * chance[v] for v, n in patterns)
    score = F.lit(math.log((yes + 1) / (n - yes + 1)))
    for r in sums:
        weight = math.log((r.yes + 1) / (yes + 8)) - math.log((r.no + 1) / (n - yes + 8))
        score = score + F.when(F.col(r.feature) == r.level, weight).otherwise(0.0)
    return named.where(score > 0).select(*candidates.columns)


def _listed(kinds: list[str]) -> F.Column:
    own = F.filter("spans", lambda s: s["kind"].isin(kinds))
    return F.coalesce(F.array_join(F.transform(own, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","), F.lit(""))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """doc_id and ``spans``: kind, start and end of everything found, by kind, then start.

    Places count code points, and ``end`` is the first one behind the span. Matches of one kind
    don't overlap; a match that fails its check is dropped and not tried again in part. A null
    text is empty. Rows are looked at one by one, so repeated or null doc_ids do no harm.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("id", F.monotonically_increasing_id())
    # The number of a row depends on how the table is read, so it's written down with the matches.
    found = materialize(find_matches(texts), "personal_data")
    matches = place_matches(found)
    secrets = find_secrets(matches.where("kind = 'secret'"))
    valid = matches.where("kind <> 'secret'").where(VALID).unionByName(secrets)
    order = F.array_position(F.array(*map(F.lit, PATTERNS)), F.col("kind"))
    spans = valid.groupBy("id").agg(F.array_sort(F.collect_list(F.struct(order.alias("order"), "start", "end", "kind"))).alias("spans"))
    return found.select("id", "doc_id").join(spans, "id", "left").select(
        "doc_id", F.coalesce(F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))), F.array()).alias("spans")
    )


def personal_data_report(documents: DataFrame) -> DataFrame:
    """Counts by kind, and all spans as text with a digest of those of fixed pattern."""
    counts = [F.size(F.expr(f"filter(spans, s -> s.kind = '{k}')")).cast("bigint").alias(f"n_{k}") for k in PATTERNS]
    by_pattern, others = counts[: len(BASE)], counts[len(BASE) :]
    return find_personal_data(documents).select("doc_id", *by_pattern, F.sha2(_listed(BASE), 256).alias("base_sha256"), _listed(list(PATTERNS)).alias("spans"), *others)
