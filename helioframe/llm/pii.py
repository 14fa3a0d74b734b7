"""Personal data in texts, by weak supervision, in Spark SQL expressions alone.

Strict rules find email addresses, IP addresses, card numbers and phone numbers. A wider pattern
also finds what only looks like them: obfuscated addresses, local phone numbers, other long numbers.
Three labelers vote on each of these candidates - its format, lists of known prefixes and domains,
and the words before it - or abstain. Expectation maximisation estimates how reliable their votes
are and so how likely each candidate is personal; a logistic regression on the candidates' features
learns from that, and adds likely candidates to what the strict rules found. A few examples stand for
the forms that a corpus may hardly show, and take part in both steps.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

#: Quantifiers are possessive and matches can't begin inside a run that failed, so that matching
#: takes linear time and no deep recursion on any text.
EMAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
PATTERNS = (EMAIL, IP, CARD, PHONE)

OBFUSCATED = (r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[(\[{]at[)\]}] ?[A-Za-z0-9-]++"
              r"(?: ?(?:\.|[(\[{]dot[)\]}]) ?[A-Za-z0-9-]++)++")
NUMBER = (r"(?<![A-Za-z0-9._%+@-])(?<![0-9][ ().-]{1,3})[+(]?[0-9](?:[ ().-]{0,3}+[0-9]){6,}+"
          r"(?![A-Za-z0-9@])")
CANDIDATE = f"{EMAIL}|{OBFUSCATED}|{NUMBER}"

IP_PARTS = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"

#: Mail domains, country codes and card issuers' prefixes; addresses that belong to no one.
KNOWN = (r"(?i)@(?:gmail|googlemail|outlook|hotmail|yahoo|icloud|gmx|web|orange|free|proton)\."
         r"|@[a-z0-9.-]+\.(?:com|org|net|edu|gov|de|fr|es|it|uk|eu|info|io)$"
         r"|^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])"
         r"|^(?:4[0-9]{3}|5[1-5][0-9]{2}|2[2-7][0-9]{2}|3[47][0-9]{2}|6011|65[0-9]{2})[ -]?[0-9]{4}[ -]?[0-9]{4}")
NO_ONES = r"^(?:0|10|127|192\.168|169\.254|255)\.[0-9.]+$|^(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9]"
CUE = (r"(?i)(?<![a-z])(?:e-?mail|mail|contact|kontakt|contacto|reach|write(?: to)?|(?:tele)?phone"
       r"|t[eé]l(?:[eé]fono?|[eé]phone)?|call|mobile|handy|fax|card|visa|mastercard|karte|carte|tarjeta|ip|address)"
       r"(?: me| us)?[^A-Za-z0-9]{0,4}(?:is|at|on|:)?[^A-Za-z0-9]*$")
OTHER_CUE = (r"(?i)(?:isbn|issn|doi|version|release|section|figure|order|invoice|part|serial|token"
             r"|number of|id|no)[^A-Za-z0-9]{0,4}$")

#: Candidates in context, all made up, and whether they are personal.
EXAMPLES = (
    ("write to jo (at) example (dot) com", True), ("jane.doe [at] mail [dot] example.org", True),
    ("see kim{at}example.net", True), ("contact me: lee (at) example (dot) org", True),
    ("phone: (020) 7946 0958", True), ("call 01632 960 983", True), ("Telefon: 030 23125 042", True),
    ("t\u00e9l: 01 99 00 12 34", True), ("call us on 555-0142-77", True),
    ("order 1234 5678 9012 3456", False), ("ISBN 978 3 16 148410 0", False), ("part 555-0142-77", False),
    ("a total of 12 500 000", False), ("pages 1204-1377", False), ("about 3.14159265358", False),
    ("in 1999 2004 2011", False), ("and 4929123456789013", False), ("the 020 7946 0958", False),
    ("card 4929 1234 5678 9013", False), ("since 2021-03-04 12", False), ("id 79460958", False))
#: The examples' weight, as a share of that of all candidates.
EXAMPLES_SHARE = 0.5

CONTEXT_CHARS = 40
BLOCK_PIECES = 512
MARK = "\u0001"

SPAN = "struct<start:bigint,end:bigint,value:string,before:string>"


def _matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as an array of ``SPAN``, in code points.

    Matches are put between marks and the text is split at these, so each second piece is a match.
    Positions are running sums of the pieces' lengths, within blocks of pieces, which keeps texts
    with very many matches fast.
    """
    clean = F.translate(text, MARK, "\u0002")
    pieces = F.split(F.regexp_replace(clean, pattern, f"{MARK}$0{MARK}"), MARK, -1)

    def spans_of(block: Column, start: Column) -> Column:
        def step(state: Column, piece: Column) -> Column:
            end = state["at"] + F.char_length(piece)
            span = F.struct(state["at"].alias("start"), end.alias("end"), piece.alias("value"),
                            F.right(state["last"], F.lit(CONTEXT_CHARS)).alias("before"))
            return F.struct(end.alias("at"), piece.alias("last"), (~state["match"]).alias("match"),
                            F.when(state["match"], F.concat(state["spans"], F.array(span)))
                            .otherwise(state["spans"]).alias("spans"))
        first = F.struct(start.alias("at"), F.lit("").alias("last"), F.lit(False).alias("match"),
                         F.array().cast(f"array<{SPAN}>").alias("spans"))
        return F.aggregate(block, first, step, lambda state: state["spans"])

    def within(pieces: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(1), F.size(pieces), F.lit(BLOCK_PIECES)),
                             lambda at: F.slice(pieces, at, F.lit(BLOCK_PIECES)))
        sizes = F.transform(blocks, lambda b: F.aggregate(
            b, F.lit(0).cast("long"), lambda n, piece: n + F.char_length(piece)))
        return F.flatten(F.transform(blocks, lambda block, k: spans_of(block, F.aggregate(
            F.slice(sizes, F.lit(1), k), F.lit(0).cast("long"), lambda n, size: n + size))))

    # Handing the pieces to a lambda computes them once.
    return F.flatten(F.transform(F.array(pieces), within))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether up to 19 digits have a right check digit: every second one from the right counts
    double, less 9 if over 9."""
    padded = F.rpad(F.reverse(digits), 19, "0")
    doubled = F.translate(padded, "0123456789", "0246813579")
    total = sum((F.substring(doubled if k % 2 == 0 else padded, k, 1).try_cast("int")
                 for k in range(1, 20)), F.lit(0))
    return F.length(digits).between(12, 19) & (total % 10 == 0)


def _valid(kind: str, value: Column) -> Column:
    """The checks a match of a strict rule must pass."""
    return {"email": F.lit(True), "ip": value.rlike(IP_PARTS), "card": _luhn(_digits(value)),
            "phone": F.length(_digits(value)).between(8, 15)}[kind]


def strict_spans(text: Column) -> Column:
    """Array of ``(kind, start, end)`` of what the strict rules find; ``kind`` is an index."""
    needs = {"email": text.contains("@"), "ip": text.rlike(r"[0-9]\.[0-9]"),
             "card": text.rlike("[0-9][ -]?[0-9][ -]?[0-9][ -]?[0-9]"), "phone": text.contains("+")}
    none = F.array().cast("array<struct<kind:int,start:bigint,end:bigint>>")

    def of_kind(number: int, kind: str) -> Column:
        valid = F.filter(_matches(text, PATTERNS[number]), lambda s: _valid(kind, s["value"]))
        spans = F.transform(valid, lambda s: F.struct(
            F.lit(number).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
        return F.coalesce(F.when(needs[kind], spans), none)

    return F.concat(*[of_kind(number, kind) for number, kind in enumerate(KINDS)])


def candidates(text: Column) -> Column:
    """Array of ``SPAN`` of everything that looks like personal data, strict matches included."""
    return (F.when(text.rlike(r"@|[(\[{]at[)\]}]|[0-9][0-9 ().-]{6}"), _matches(text, CANDIDATE))
            .otherwise(F.array().cast(f"array<{SPAN}>")))


def _flag(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)


def _is_strict(value: Column) -> Column:
    return ((value.rlike(f"^(?:{EMAIL})$"))
            | (value.rlike(f"^(?:{IP})$") & _valid("ip", value))
            | (value.rlike(r"^[0-9 -]+$") & F.length(_digits(value)).between(16, 19)
               & _luhn(_digits(value)))
            | (value.startswith("+") & _valid("phone", value)))


def votes(span: Column) -> list[Column]:
    """What format, lists and context say: 1 personal, -1 not, 0 nothing."""
    value, before = span["value"], span["before"]
    return [
        F.when(_is_strict(value), 1).when(value.rlike(OBFUSCATED), 0)
        .when(F.length(_digits(value)).between(9, 12), 0).otherwise(-1),
        F.when(value.rlike(NO_ONES), -1).when(value.rlike(KNOWN), 1).otherwise(0),
        F.when(before.rlike(CUE), 1).when(before.rlike(OTHER_CUE), -1).otherwise(0)]


def features(span: Column) -> list[Column]:
    """Zeros and ones that describe a candidate; the first is always one."""
    value, before = span["value"], span["before"]
    digits = _digits(value)
    return [F.lit(1), _flag(_is_strict(value)), _flag(value.rlike(OBFUSCATED)),
            _flag(value.startswith("+")), _flag(F.length(digits).between(9, 12)),
            _flag(F.length(digits) > 15), _flag(value.rlike(KNOWN)), _flag(value.rlike(NO_ONES)),
            _flag(before.rlike(CUE)), _flag(before.rlike(OTHER_CUE)),
            _flag(before.rlike(CUE) & F.length(digits).between(7, 12) & ~value.rlike("@"))]


def _sigmoid(x: Column) -> Column:
    return 1 / (1 + F.exp(-x))


def _sum(items: Column, value) -> Column:
    return F.aggregate(items, F.lit(0.0), lambda total, item: total + value(item))


def _estimate(rows: Column, labelers: int, rounds: int) -> Column:
    """Expectation maximisation: how likely the candidates of each row are personal.

    ``rows`` holds ``(votes, features, n)``. A labeler's reliability is how often it gives each vote
    to personal candidates and to others. The start is the share of votes for personal.
    """
    def likelihood(row: Column, state: Column, share) -> Column:
        size = _sum(state, lambda s: s["n"] * share(s["p"]))
        result = size + 1
        for k in range(labelers):
            same = _sum(state, lambda s, k=k: F.when(s["votes"][k] == row["votes"][k],
                                                     s["n"] * share(s["p"])).otherwise(0.0))
            result = result * (same + 0.1) / (size + 0.3)
        return result

    def with_chance(row: Column, chance: Column) -> Column:
        return F.struct(row["votes"].alias("votes"), row["features"].alias("features"),
                        row["n"].alias("n"), chance.alias("p"))

    def again(state: Column, _: Column) -> Column:
        def update(row: Column) -> Column:
            yes = likelihood(row, state, lambda p: p)
            no = likelihood(row, state, lambda p: 1 - p)
            return with_chance(row, yes / (yes + no))
        return F.transform(state, update)

    start = F.transform(rows, lambda row: with_chance(row, _sigmoid(2 * F.aggregate(
        row["votes"], F.lit(0.0), lambda total, vote: total + vote))))
    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), start, again)


def _regress(rows: Column, width: int, steps: int, rate: float = 2.0, penalty: float = 0.002) -> Column:
    """Weights of a logistic regression of ``p`` on ``features``, by gradient descent."""
    total = _sum(rows, lambda row: row["n"])

    def score(weights: Column, row: Column) -> Column:
        return sum((weights[k] * row["features"][k] for k in range(width)), F.lit(0.0))

    def step(weights: Column, _: Column) -> Column:
        errors = F.transform(rows, lambda row: F.struct(
            (row["n"] / total * (_sigmoid(score(weights, row)) - row["p"])).alias("error"),
            row["features"].alias("features")))
        return F.flatten(F.transform(F.array(errors), lambda errors: F.array(*[
            weights[k] - rate * (_sum(errors, lambda e, k=k: e["error"] * e["features"][k])
                                 + penalty * weights[k]) for k in range(width)])))

    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)),
                       F.array(*[F.lit(0.0)] * width), step)


@dataclass
class SpanModel:
    weights: list[float]
    threshold: float = 0.8

    def accepts(self, span: Column) -> Column:
        score = sum((F.lit(w) * f for w, f in zip(self.weights, features(span))), F.lit(0.0))
        return _sigmoid(score) >= self.threshold


def train(docs: DataFrame, text_col: str = "text", rounds: int = 20, steps: int = 600) -> SpanModel:
    """Learn from all candidates in ``docs``, without labels, and from ``EXAMPLES``.

    Candidates are counted by their votes and features first, of which there are few combinations
    whatever the number of documents. Without candidates the examples alone decide.
    """
    span = F.col("span")
    width = len(features(span))

    def described(texts: DataFrame, *others: str) -> DataFrame:
        return (texts.select(F.explode(candidates(F.col("text"))).alias("span"), *others)
                .select(F.array(*votes(span)).alias("votes"), F.array(*features(span)).alias("features"), *others))

    def gathered(condition: str, *columns: str) -> Column:
        row = F.when(F.expr(condition), F.struct("votes", "features", *columns))
        return F.sort_array(F.collect_list(row))

    counted = (described(docs.select(F.col(text_col).alias("text"))).groupBy("votes", "features")
               .agg(F.count("*").cast("double").alias("n")))
    examples = described(docs.sparkSession.createDataFrame(EXAMPLES, "text string, personal boolean"), "personal")
    both = (counted.withColumn("p", F.lit(None).cast("double")).unionByName(
                examples.select("votes", "features", F.lit(None).cast("double").alias("n"),
                                F.when(F.col("personal"), 1.0).otherwise(0.0).alias("p")))
            .agg(gathered("p is null", "n").alias("rows"), gathered("p is not null", "p").alias("known")))
    total = F.greatest(_sum(F.col("rows"), lambda row: row["n"]), F.lit(1.0))
    share = total * EXAMPLES_SHARE / F.size("known")
    rows = F.concat("rows", F.transform("known", lambda row: F.struct(
        row["votes"].alias("votes"), row["features"].alias("features"), F.lit(1.0).alias("n"))))
    likely = both.select(_estimate(rows, 3, rounds).alias("likely"), F.size("rows").alias("seen"), "known",
                         share.alias("share"))
    # What the examples show is certain; for the rest, the labelers' estimate counts.
    lessons = F.concat(F.slice("likely", F.lit(1), F.col("seen")), F.transform("known", lambda row: F.struct(
        row["votes"].alias("votes"), row["features"].alias("features"), F.col("share").alias("n"),
        row["p"].alias("p"))))
    return SpanModel(likely.select(lessons.alias("rows")).select(_regress(F.col("rows"), width, steps)).first()[0])


def personal_spans(text: Column, model: SpanModel) -> tuple[Column, Column]:
    """``(strict, added)`` arrays of ``(kind, start, end)`` of a text column.

    Positions are in code points, the end exclusive. Added are candidates that the model accepts and
    that overlap no strict span. Null and empty texts have none.
    """
    text = F.coalesce(text, F.lit(""))
    strict = strict_spans(text)

    def kind(span: Column) -> Column:
        value = span["value"]
        return (F.when(value.rlike("@|[(\\[{]at"), 0).when(value.rlike(f"^(?:{IP})$"), 1)
                .when(F.length(_digits(value)) > 15, 2).otherwise(3))

    added = F.transform(F.filter(candidates(text), model.accepts), lambda s: F.struct(
        kind(s).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return strict, added


def with_personal_data(docs: DataFrame, model: SpanModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``strict_spans`` and ``all_spans``, each sorted by kind and start. Earlier columns with
    these names are replaced."""
    strict, added = personal_spans(F.col(text_col), model)
    found = docs.withColumns({"strict_spans": F.array_sort(strict), "added_spans": added})
    free = F.filter("added_spans", lambda a: ~F.exists("strict_spans", lambda s: (
        s["start"] < a["end"]) & (a["start"] < s["end"])))
    return (found.withColumn("all_spans", F.when(F.size("added_spans") == 0, F.col("strict_spans"))
                             .otherwise(F.array_sort(F.concat("strict_spans", free))))
            .drop("added_spans"))


def mask_personal_data(docs: DataFrame, model: SpanModel, text_col: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind, such as ``<EMAIL>``.

    Of overlapping spans the first is replaced, and the rest of the others with it. Null stays null.
    """
    names = F.array(*[F.lit(f"<{kind.upper()}>") for kind in KINDS])
    text = F.col("text")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])

    def step(state: Column, span: Column) -> Column:
        gap = F.greatest(span["start"] - state["at"], F.lit(0)).cast("int")
        piece = F.when(span["start"] >= state["at"], F.concat(
            F.substring(text, state["at"].cast("int") + 1, gap), names[span["kind"]])).otherwise("")
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.concat(state["text"], F.array(piece)).alias("text"))

    in_order = F.array_sort(F.transform("all_spans", lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    masked = F.aggregate(in_order, F.struct(F.lit(0).cast("long").alias("at"),
                                            F.array().cast("array<string>").alias("text")), step,
                         lambda s: F.concat(F.array_join(s["text"], ""), F.substring(
                             text, s["at"].cast("int") + 1, F.lit(2**31 - 1))))
    masked = F.when(F.size("all_spans") > 0, masked).otherwise(text)
    return (with_personal_data(docs.select(row.alias("row"), F.col(text_col).alias("text")), model)
            .withColumn("masked", masked)
            .select(*["masked" if c == text_col else F.col("row")[c] for c in docs.columns])
            .toDF(*docs.columns))
