"""Personal data in texts: exact base patterns plus weakly supervised finds.

Four kinds of span are found by fixed rules: e-mail and IP addresses, card
numbers and international phone numbers. Two more kinds have no exact form:
secrets (keys, access tokens) and numbers that identify a person without being
written in a standard way. Their candidates are voted on by three labelers: a
pattern for the usual form, a gazetteer of words that announce such data, and
the punctuation around the span. Expectation-maximisation over the votes of all
candidates estimates how reliable each labeler is, and the resulting
probabilities train a naive Bayes classifier on the spans' own features,
which has the last word.

Everything that touches rows is a DataFrame expression. Positions come from
splitting a text at a pattern: the lengths of the pieces and of the matches add
up to the offsets, in code points.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from math import log, prod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.config import storage_root
from encore.llm.documents import read_table, whole_text

#: Base patterns, written without backtracking so that long runs cost no more than their length.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?+[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

#: Candidates for the two kinds without an exact form.
SECRET = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{16,}+"
# A run of digit groups that is no part of a longer list and no date; its digits are counted afterwards.
NUMBER = (
    r"(?<![0-9A-Za-z+.])(?<![0-9][\x20./-])(?![0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9]))"
    r"\(?[0-9]{2,}+(?:[)\x20./-]{1,2}+[0-9]{2,}+){0,5}+(?![0-9A-Za-z]|[\x20./-][0-9])"
)

KINDS = ("email", "ip", "card", "phone", "secret", "number")

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_USUAL_FORM = {
    "secret": r"^(?:[0-9a-f]{32,}|[0-9A-F]{32,}|[A-Za-z0-9+/_-]{36,})$",
    "number": r"^(?:\([0-9]{3}\) [0-9]{3}-[0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}|0[1-9](?:[ .][0-9]{2}){4}|0[1-9][0-9]{1,3}[ /-][0-9]{5,8}|[6-9][0-9]{1,2}(?: [0-9]{2,3}){3})$",
}
#: Words that announce a secret or a personal number shortly before it.
_ANNOUNCING = {
    "secret": r"(?i)\b(?:token|secret|password|passwd|api.?key|access.?key|bearer|credential)s?\b",
    "number": (
        r"(?i)\b(?:phone|tel|telephone|mobile|cell|fax|call|ssn|social security|passport"
        r"|t\u00e9l|t\u00e9l\u00e9phone|portable|appele[rz]|telefon|handy|mobil|rufnummer|anrufen|tel\u00e9fono|m\u00f3vil|llam[ae]r?|pasaporte|reisepass|passeport)\b"
    ),
}
_LABELERS = ("usual_form", "announced", "set_off")
_FEATURES = ("length", "digits", "variety", "quoted")
#: How much of the text before a candidate is searched for announcing words.
_BEFORE = 24


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _blocks(values: Column) -> Column:
    """An array cut into about as many blocks as each block has values; one empty block if there are none."""
    width = F.greatest(F.lit(1), F.ceil(F.sqrt(F.size(values))).cast("int"))
    return F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(values)), width), lambda at: F.slice(values, at, width))


def running_totals(sizes: Column) -> Column:
    """The sum of an array of integers up to and including each of them.

    A fold copies what it has gathered for every value it adds. So it goes over
    the blocks first and then inside each block, and never gathers a long list.
    """

    def fold(values: Column, start: Column) -> Column:
        return F.aggregate(values, F.array(start), lambda done, value: F.concat(done, F.array(F.element_at(done, -1) + value)))

    def inside(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda total, value: total + value))
        starts = F.slice(fold(totals, F.lit(0)), F.lit(1), F.size(blocks))
        return F.flatten(F.zip_with(blocks, starts, lambda block, start: F.slice(fold(block, start), F.lit(2), F.size(block))))

    return _once(sizes, lambda values: _once(_blocks(values), inside))


def find_spans(text: Column, pattern: str, needs: Column) -> Column:
    """All matches with their offsets, leftmost first; ``needs`` is a cheap test that a match requires.

    ``before`` is the end of the text since the match before, ``after`` the
    character that follows.
    """

    def place(found: Column) -> Column:
        matches, gaps = found["matches"], found["gaps"]
        parts = F.zip_with(matches, F.slice(gaps, F.lit(1), F.size(matches)), lambda match, gap: F.struct(
            match.alias("match"), F.right(gap, F.lit(_BEFORE)).alias("before"), (F.length(gap) + F.length(match)).alias("size")
        ))
        parts = F.zip_with(parts, F.slice(gaps, F.lit(2), F.size(matches)), lambda part, gap: F.struct(
            part["match"].alias("match"), part["before"].alias("before"), F.left(gap, F.lit(1)).alias("after"), part["size"].alias("size")
        ))
        return _once(parts, lambda parts: F.zip_with(parts, running_totals(F.transform(parts, lambda part: part["size"])), lambda part, end: F.struct(
            (end - F.length(part["match"])).alias("start"), end.alias("end"), part["match"].alias("match"),
            part["before"].alias("before"), part["after"].alias("after"),
        )))

    found = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("matches"), F.split(text, pattern, -1).alias("gaps"))
    nothing = F.array().cast("array<struct<start:int,end:int,match:string,before:string,after:string>>")
    return F.when(needs, _once(found, place)).otherwise(nothing)


def _clear_of(spans: Column, taken: Column) -> Column:
    """The spans that overlap none of the taken ones, which are searched block by block in order of their starts."""
    overlap = lambda x, y: (x["start"] < y["end"]) & (y["start"] < x["end"])
    bounds = lambda block: F.struct(
        F.get(block, F.lit(0))["start"].alias("start"), F.array_max(F.transform(block, lambda x: x["end"])).alias("end"), block.alias("spans")
    )
    return _once(F.transform(_once(F.array_sort(taken), _blocks), bounds), lambda blocks: F.filter(spans, lambda x: ~F.exists(
        blocks, lambda block: F.coalesce(overlap(x, block), F.lit(False)) & F.exists(block["spans"], lambda y: overlap(x, y))
    )))


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(match: Column) -> Column:
    """Whether the digits of a card number carry a valid check digit."""
    figures = F.split(F.reverse(_digits(match)), "")

    def weigh(figure: Column, place: Column) -> Column:
        value = figure.try_cast("int") * F.when(place % 2 == 1, 2).otherwise(1)
        return F.coalesce(F.when(value > 9, value - 9).otherwise(value), F.lit(0))

    return F.aggregate(F.transform(figures, weigh), F.lit(0), lambda total, value: total + value) % 10 == 0


def base_spans(text: Column) -> dict[str, Column]:
    """The spans of the four exact kinds."""
    digit = text.rlike("[0-9]")
    count = lambda x: F.length(_digits(x["match"]))
    return {
        "email": find_spans(text, EMAIL, F.contains(text, F.lit("@"))),
        "ip": F.filter(find_spans(text, IP, digit), lambda x: x["match"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
        "card": F.filter(find_spans(text, CARD, digit), lambda x: F.when(count(x).between(12, 19), passes_luhn(x["match"])).otherwise(False)),
        "phone": F.filter(find_spans(text, PHONE, F.contains(text, F.lit("+"))), lambda x: count(x).between(9, 15)),
    }


def _candidate(kind: str):
    """Votes and features of a candidate span."""

    def describe(span: Column) -> Column:
        match, before = span["match"], span["before"]
        around = F.concat(F.right(before, F.lit(1)), F.lit("x"), span["after"])
        size = F.length(match)
        share = F.length(_digits(match)) / size
        quoted = around.rlike("^[\"'`(\\[<]x[\"'`)\\]>]$")
        return F.struct(
            F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
            match.rlike(_USUAL_FORM[kind]).alias("usual_form"),
            before.rlike(_ANNOUNCING[kind]).alias("announced"),
            before.rlike("[=:]\\s*[\"'`]?$").alias("set_off"),
            F.least(F.lit(15), F.floor(size / 4)).cast("int").alias("length"),
            F.floor(share * 5).cast("int").alias("digits"),
            F.least(F.lit(5), F.floor(F.size(F.array_distinct(F.split(match, ""))) / 4)).cast("int").alias("variety"),
            F.when(quoted, 1).otherwise(0).alias("quoted"),
        )

    return describe


def vote_probabilities(votes: dict[tuple[bool, ...], int], rounds: int = 200) -> dict[tuple[bool, ...], float]:
    """Probability that a candidate is real, for each combination of votes.

    Expectation-maximisation for labelers that err independently, each with
    its own rates of hits and of false alarms. The start assumes that every
    labeler is right more often than not.
    """
    if not votes:
        return {}
    size = len(next(iter(votes)))
    share, hits, alarms = 0.5, [0.8] * size, [0.2] * size
    real: dict[tuple[bool, ...], float] = {}
    for _ in range(rounds):
        for vote in votes:
            yes = share * prod(h if v else 1 - h for v, h in zip(vote, hits))
            no = (1 - share) * prod(a if v else 1 - a for v, a in zip(vote, alarms))
            real[vote] = yes / (yes + no)
        total, positive = sum(votes.values()), sum(n * real[v] for v, n in votes.items())
        # One imaginary vote either way keeps the rates off 0 and 1.
        share = (positive + 1) / (total + 2)
        hits = [(sum(n * real[v] for v, n in votes.items() if v[k]) + 0.8) / (positive + 1) for k in range(size)]
        alarms = [(sum(n * (1 - real[v]) for v, n in votes.items() if v[k]) + 0.2) / (total - positive + 1) for k in range(size)]
    return real


def train_span_classifier(candidates: DataFrame) -> Callable[[Column], Column]:
    """A function from a candidate span to the log-odds that it is real.

    The corpus is reduced to counts per combination of votes and features,
    which are small whatever its size.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in _FEATURES]))
    counts = candidates.select("kind", *_LABELERS, pairs.alias("_pair")).groupBy("kind", *_LABELERS, "_pair").count().collect()
    votes: dict = defaultdict(lambda: defaultdict(int))
    for row in counts:
        if row["_pair"]["feature"] == _FEATURES[0]:
            votes[row["kind"]][tuple(row[x] for x in _LABELERS)] += row["count"]
    real = {kind: vote_probabilities(dict(found)) for kind, found in votes.items()}
    weights: dict = defaultdict(lambda: [1.0, 1.0])
    totals: dict = defaultdict(lambda: [1.0, 1.0])
    for row in counts:
        chance = real[row["kind"]][tuple(row[x] for x in _LABELERS)]
        name, value = row["_pair"]
        for sums in (weights[row["kind"], name, value], totals[row["kind"], name]):
            sums[0] += row["count"] * chance
            sums[1] += row["count"] * (1 - chance)
    tables: dict = defaultdict(list)
    for (kind, name, value), (yes, no) in sorted(weights.items()):
        all_yes, all_no = totals[kind, name]
        tables[name] += [F.lit(f"{kind} {value}"), F.lit(log(yes / all_yes) - log(no / all_no))]
    prior = [x for kind in sorted(votes) for x in (F.lit(kind), F.lit(log(totals[kind, "length"][0] / totals[kind, "length"][1])))]

    def log_odds(span: Column) -> Column:
        if not prior:
            return F.lit(0.0)
        score = F.create_map(*prior)[span["kind"]]
        for name, table in tables.items():
            score += F.coalesce(F.create_map(*table)[F.concat_ws(" ", span["kind"], span[name].cast("string"))], F.lit(0.0))
        return score

    return log_odds


def _listed(spans: Column) -> Column:
    """``kind:start:end`` entries by start, then kind in the order of KINDS."""
    return F.concat_ws(",", F.transform(F.array_sort(spans), lambda x: F.concat_ws(
        ":", F.element_at(F.array(*map(F.lit, KINDS)), x["kind"] + 1), x["start"].cast("string"), x["end"].cast("string")
    )))


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Personal data in every whole text.

    Columns: ``doc_id``, counts of the four exact kinds, ``base_sha256`` (digest
    of their listed spans) and ``spans`` (all spans). Offsets count code points
    and ends are exclusive. Null texts count as empty and have no spans. Added
    spans never overlap exact ones. One row per input row, repeated ones too.
    """
    storage_root(docs.sparkSession)
    rows = docs.select(F.col(doc_id).alias("doc_id"), whole_text(text).alias("_text"))
    body = F.col("_text")
    base = base_spans(body)
    place = lambda code: lambda x: F.struct(x["start"].alias("start"), F.lit(code).alias("kind"), x["end"].alias("end"))
    exact = F.concat(*[F.transform(base[kind], place(code)) for code, kind in enumerate(KINDS[:4])])
    digit = body.rlike("[0-9]")
    numbers = F.filter(find_spans(body, NUMBER, digit), lambda x: F.length(_digits(x["match"])).between(7, 15))
    open_kinds = F.concat(F.transform(find_spans(body, SECRET, digit), _candidate("secret")), F.transform(numbers, _candidate("number")))
    # The texts are searched once; everything after works on the spans.
    found = rows.select("doc_id", exact.alias("_exact"), open_kinds.alias("_open")).withColumn(
        "_open", _clear_of(F.col("_open"), F.col("_exact"))
    ).checkpoint()
    log_odds = train_span_classifier(found.select(F.inline("_open")))
    accepted = F.filter("_open", lambda x: log_odds(x) > 0)
    added = F.transform(accepted, lambda x: F.struct(
        x["start"].alias("start"), F.when(x["kind"] == "secret", 4).otherwise(5).alias("kind"), x["end"].alias("end")
    ))
    count = lambda code: F.size(F.filter("_exact", lambda x: x["kind"] == code)).cast("long")
    return found.select(
        "doc_id", *[count(code).alias(f"n_{kind}") for code, kind in enumerate(KINDS[:4])],
        F.sha2(_listed(F.col("_exact")), 256).alias("base_sha256"),
        _listed(F.concat("_exact", added)).alias("spans"),
    )


def find_personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents of a folder."""
    return find_personal_data(read_table(spark, tables_dir))
