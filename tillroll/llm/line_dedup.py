"""Removing lines that repeat, exactly or nearly, across a corpus; in DataFrame functions only.

Lines are compared in normal form: lower case, letters and digits only. Lines of any length with equal normal forms are copies.
Near copies are sought among distinct lines of some words, in two ways. Lines that share a run of words are candidates, where
a few runs, those with the smallest hashes, stand for each line: a changed word breaks only the runs it is in.
So are lines whose 64-bit SimHashes differ in at most two bits: with the bits cut into four blocks, at least two blocks
then agree, so lines are joined on pairs of blocks. Candidates whose edit similarity is high enough are linked. Of each
connected group of lines only the first occurrence stays in its document. Similar lines with small edits in more than a
quarter of their words can be missed.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_groups
from tillroll.llm.shared import broadcast_if_small, document_key
from tillroll.session import materialize, materialize_result

#: Bits of each SimHash block; a key is a pair of blocks.
BLOCKS = (16, 16, 16, 16)

#: Most bits in which the SimHashes of candidates differ.
BITS = 2

#: Lines with fewer words say too little for one that differs to be called a copy; only equal ones are.
LEAST_WORDS = 5

#: Words of a run, and of a run in a line too short to keep a longer one whole; lines of 8 and 9 words have both kinds.
RUN, SHORT_RUN = 3, 2
RUN_FROM, SHORT_RUN_TO = 8, 9

#: Runs that stand for a line in the search for similar lines, of each length.
SKETCH = 6

#: Words from which the runs of a line are found by aggregation, which takes a third of the time for each word.
LONG = 16

#: Numbers that change the order of hashes when combined with them by exclusive or; a long line has the smallest run in each order.
ORDERS = [(k << 61) - (k >> 2 << 64) for k in range(SKETCH)]

#: Most words, in percent, that differ between similar lines.
EDITED = 30

#: Rows of two numbers up to which a table is small enough to send to every executor: 16 MB.
NUMBERS = 1_000_000

#: Letters of scripts written without spaces; each counts as a word.
#: They lie beyond U+0E00, and looking up a script takes long.
SPACELESS = r"[\x{E00}-\x{3FFFF}&&[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]]"

#: Every 8th bit of a long: eight counters of 8 bits.
LANES = 0x0101010101010101

#: Most words that such counters can tell the majority of.
COUNTED = (1 << 6) - 1


def normal_form(line: Column) -> Column:
    """Lower case, with every run of other characters than letters, their marks and digits as one space."""
    return F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{M}\p{N}]+", " "))


def spaceless(line: Column) -> Column:
    """Whether a line has letters of scripts written without spaces; they take three bytes or more, so most lines need no search."""
    return (F.octet_length(line) >= F.length(line) + 2) & line.rlike(SPACELESS)


def words_of(line: Column) -> Column:
    """The words of a normal form."""
    spaced = F.trim(F.regexp_replace(line, f"({SPACELESS})", " $1 "))
    return F.when(spaceless(line), F.split(spaced, " +")).otherwise(F.split(line, " "))


def _lines(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Each line with letters or digits: doc_id, row (document key), place, line (normal form), hash, words (their number) and runs.

    The lines are stored, as normal forms are dear and several later steps need them. Only lines of a middling length have runs
    here, their run sketch; ``line_marks`` finds those of longer lines.
    """
    key = document_key(F.col(doc_id), F.col(text))
    split = docs.select(F.col(doc_id).alias("doc_id"), key.alias("row"), F.split(F.col(text), "\n").alias("raws"))
    lines = split.select("doc_id", "row", F.posexplode("raws").alias("place", "raw")).select("doc_id", "row", "place", normal_form(F.col("raw")).alias("line"))
    words = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1
    words = F.when(spaceless(F.col("line")), words + F.regexp_count("line", F.lit(SPACELESS))).otherwise(words)
    runs = F.when(F.col("words").between(LEAST_WORDS, LONG - 1), run_sketch(F.col("line")))
    lines = lines.select("*", F.xxhash64("line").alias("hash"), words.alias("words")).select("*", runs.alias("runs"))
    return materialize(lines, "zstd").filter("line <> ''")


def line_marks(lines: DataFrame) -> DataFrame:
    """What each distinct line is compared by: ``hash``, ``size`` (length), ``bits`` (SimHash) and ``runs`` (run sketch).

    Every bit of a SimHash is the majority of that bit over the words' hashes. A line of more than ``COUNTED`` words has the
    smallest SimHash among its stretches of so many words. The runs that stand for a long line are the smallest in as many orders.
    """
    words = lines.select("hash", F.monotonically_increasing_id().alias("id"), F.length("line").alias("size"), words_of(F.col("line")).alias("words"))
    words = words.select("hash", "id", "size", "words", F.posexplode("words").alias("at", "word"))
    run = F.when((F.size("words") >= LONG) & (F.col("at") <= F.size("words") - RUN),
                 F.xxhash64("word", *(F.get("words", F.col("at") + k) for k in range(1, RUN))))
    words = words.select("hash", "id", "size", F.floor(F.col("at") / COUNTED).cast("int").alias("part"), F.xxhash64("word").alias("h"), run.alias("run"))
    sums = [F.sum(F.shiftrightunsigned("h", i).bitwiseAND(F.lit(LANES))).alias(f"s{i}") for i in range(8)]
    least = [F.min(F.col("run").bitwiseXOR(F.lit(order))).alias(f"r{k}") for k, order in enumerate(ORDERS)]
    votes = words.groupBy("hash", "id", "part").agg(F.max("size").alias("size"), F.count("*").alias("n"), *sums, *least)

    # Adding the same amount to all counters carries into bit 6 of those that more than half of the words raised.
    votes = votes.withColumn("lift", (F.lit(COUNTED) - F.floor(F.col("n") / 2)) * F.lit(LANES))
    raised = [F.shiftleft(F.shiftrightunsigned(F.col(f"s{i}") + F.col("lift"), 6).bitwiseAND(F.lit(LANES)), i) for i in range(8)]
    marks = votes.withColumn("bits", reduce(lambda a, b: a.bitwiseOR(b), raised)).groupBy("hash").agg(
        F.max("size").alias("size"), F.min("bits").alias("bits"), *(F.min(f"r{k}").alias(f"r{k}") for k in range(SKETCH)))
    runs = F.array_distinct(F.array(*(F.col(f"r{k}").bitwiseXOR(F.lit(order)) for k, order in enumerate(ORDERS))))
    return materialize(marks.select("hash", "size", "bits", F.when(F.col("r0").isNotNull(), runs).alias("runs")))


def block_keys(bits: Column) -> Column:
    """One key for each pair of blocks."""
    starts = [sum(BLOCKS[:i]) for i in range(len(BLOCKS))]
    blocks = [F.shiftrightunsigned(bits, a).bitwiseAND(F.lit((1 << n) - 1)) for a, n in zip(starts, BLOCKS, strict=True)]
    return F.array(*(F.shiftleft(F.shiftleft(blocks[i], 16).bitwiseOR(blocks[j]), 4).bitwiseOR(F.lit(k))
                     for k, (i, j) in enumerate(combinations(range(len(BLOCKS)), 2))))


def run_sketch(line: Column) -> Column:
    """The runs of words that stand for a normal form: of each kind of run that it has, the ``SKETCH`` with the smallest hashes.

    Similar lines share most runs, and hashes order the runs of all lines alike, so the smallest are mostly shared too.
    """
    def smallest(words: Column, size: int) -> Column:
        last = F.size(words) - size
        runs = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(words[i + k] for k in range(size))))
        return F.slice(F.sort_array(F.array_distinct(runs)), 1, SKETCH)

    def both(words: Column) -> Column:
        count = F.size(words)
        return (F.when(count > SHORT_RUN_TO, smallest(words, RUN)).when(count < RUN_FROM, smallest(words, SHORT_RUN))
                .otherwise(F.concat(smallest(words, RUN), smallest(words, SHORT_RUN))))

    # A lambda's argument is worked out once, however often it is used.
    return F.transform(F.array(words_of(line)), both)[0]


def shared_runs(lines: DataFrame, marks: DataFrame) -> DataFrame:
    """Runs in the sketches of several lines: ``key`` (the run), ``hash`` and ``head``, the smallest hash of a line with it.

    ``size`` and ``head_size`` are the lengths of both lines.
    """
    sketches = marks.select("hash", "size", "runs").unionByName(lines.filter("runs is not null").select("hash", F.length("line").alias("size"), "runs"))
    keys = sketches.select("hash", "size", F.explode("runs").alias("key"))
    heads = (keys.groupBy("key").agg(F.min("hash").alias("head"), F.min_by("size", "hash").alias("head_size"), F.max("hash").alias("last"))
             .filter("head <> last").drop("last"))
    return materialize(keys.join(broadcast_if_small(materialize(heads), NUMBERS), "key").distinct())


def _near(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= BITS


def _room(a_size: str, b_size: str, percent: int) -> Column:
    """Most edits between similar lines of these lengths."""
    return F.floor(F.greatest(a_size, b_size) * (100 - percent) / 100).cast("int")


def within(a: Column, b: Column, room: Column) -> Column:
    """Whether the edit distance of two different normal forms is at most ``room``.

    Lines are first compared word by word, with the words that one has more than the other left out in one piece, wherever that
    costs least. The distances of the words then add up to the lines' distance or more, and take far less time than that.
    """
    def distance(v: Column, w: Column) -> Column:
        return F.when(v == w, 0).otherwise(F.levenshtein(v, w))

    def by_word(words: Column) -> Column:
        few, many = words.few, words.many
        more = F.size(many) - F.size(few)

        def left_out(i: Column) -> Column:
            return F.when(more == 0, 0).otherwise(F.length(F.array_join(F.slice(many, i + 1, more), " ")) + 1)

        steps = F.transform(few, lambda w, i: F.struct(left_out(i).alias("gap"), distance(w, F.get(many, i)).alias("before"),
                                                       distance(w, F.get(many, i + more)).alias("after")))
        # The least cost up to each word, with the piece still to come and already left out.
        return F.aggregate(steps, F.struct(F.lit(0).alias("before"), (room + 1).alias("after")), lambda n, step: F.struct(
            (n.before + step.before).alias("before"), (F.least(n.after, n.before + step.gap) + step.after).alias("after")),
            lambda n: F.least(n.after, n.before + left_out(F.size(few))))

    x, y = F.split(a, " "), F.split(b, " ")
    words = F.when(F.size(x) < F.size(y), F.struct(x.alias("few"), y.alias("many"))).otherwise(F.struct(y.alias("few"), x.alias("many")))
    most = F.transform(F.array(words), by_word)[0]
    return F.when(most <= room, True).otherwise(F.call_function("levenshtein", a, b, room) >= 0)


def _beside(pairs: DataFrame, lines: DataFrame, **columns: Column) -> DataFrame:
    """The pairs with the given columns of both lines, as ``a_...`` and ``b_...``."""
    wanted = broadcast_if_small(materialize(pairs.select(F.explode(F.array("a", "b")).alias("hash")).distinct()), NUMBERS)
    about = materialize(lines.select("hash", "line").join(wanted, "hash", "left_semi").select("hash", *(c.alias(n) for n, c in columns.items()))
                        .dropDuplicates(["hash"]), "zstd")
    for end in "ab":
        pairs = pairs.join(about.select(F.col("hash").alias(end), *(F.col(n).alias(f"{end}_{n}") for n in columns)), end)
    return pairs


def _verified(pairs: DataFrame, lines: DataFrame, percent: int) -> DataFrame:
    """Pairs whose edit distance is at most (100 - percent) % of the longer line's length.

    Words are compared first, each as one character. Pairs with more than ``EDITED`` % of their words edited are none; an edited
    word costs its length and a space at most, so few edited words settle most other pairs, and only the rest need their texts.
    Words share 127 characters: that one pair of different words in 127 has the same one is outweighed by that bound.
    """
    words = F.split("line", " ")
    signs = F.array_join(F.transform(words, lambda word: F.char(F.pmod(F.xxhash64(word), F.lit(127)) + 1)), "")
    both = (_beside(pairs, lines, size=F.length("line"), signs=signs, longest=F.array_max(F.transform(words, F.length)))
            .withColumn("room", _room("a_size", "b_size", percent)).filter("abs(a_size - b_size) <= room"))
    most = f"cast(ceil(greatest(length(a_signs), length(b_signs)) * {EDITED} / 100) as int)"
    compared = materialize(both.withColumn("edited", F.expr(f"levenshtein(a_signs, b_signs, {most})")).filter("edited >= 0")
                           .select("a", "b", "room", F.expr("edited * (greatest(a_longest, b_longest) + 1) <= room").alias("sure")))
    unsure = _beside(compared.filter("not sure").select("a", "b", "room"), lines, line=F.col("line"))
    return materialize(compared.filter("sure").select("a", "b").unionByName(unsure.filter(within(F.col("a_line"), F.col("b_line"), F.col("room"))).select("a", "b")))


def similar_marks(marks: DataFrame) -> DataFrame:
    """Pairs of lines (``a``, ``b``) whose SimHashes differ in at most ``BITS`` bits, each SimHash standing for one of its lines.

    The SimHashes of a pair of blocks are first compared with the smallest one, which joins large families without listing
    their pairs; then those that are left with one another.
    """
    kinds = materialize(marks.groupBy("bits").agg(F.min("hash").alias("hash")))
    keys = kinds.select("bits", F.explode(block_keys(F.col("bits"))).alias("key"))
    first = keys.groupBy("key").agg(F.min("bits").alias("first"), F.max("bits").alias("last")).filter("first <> last").drop("last")
    shared = materialize(keys.join(broadcast_if_small(materialize(first), NUMBERS), "key"))
    rest = shared.filter(~_near("bits", "first"))
    pairs = (shared.filter(_near("bits", "first") & (F.col("bits") != F.col("first"))).select(F.col("first").alias("x"), F.col("bits").alias("y"))
             .unionByName(rest.select("key", F.col("bits").alias("x")).join(rest.select("key", F.col("bits").alias("y")), "key")
                          .filter((F.col("x") < F.col("y")) & _near("x", "y")).select("x", "y")).distinct())
    named = pairs.join(kinds.select(F.col("bits").alias("x"), F.col("hash").alias("a")), "x").join(kinds.select(F.col("bits").alias("y"), F.col("hash").alias("b")), "y")
    equal = marks.join(kinds.withColumnRenamed("hash", "a"), "bits").filter("a <> hash").select("a", F.col("hash").alias("b"))
    return named.select("a", "b").unionByName(equal)


def line_groups(lines: DataFrame, percent: int) -> DataFrame:
    """Groups of distinct lines that resemble one another: ``item`` (a line's hash) and ``root``.

    The lines of a run are compared with the run's first line only. Lines of a common run can resemble one another and not
    that first line, so those left in other groups are then compared with the first line that shares two runs with them.
    No step lists the pairs of a run.
    """
    marks = line_marks(lines)
    runs = shared_runs(lines, marks)
    close = F.abs(F.col("size") - F.col("head_size")) <= _room("size", "head_size", percent)
    family = runs.filter((F.col("head") != F.col("hash")) & close).select(F.col("head").alias("a"), F.col("hash").alias("b"))
    links = _verified(materialize(similar_marks(marks.select("hash", "bits")).unionByName(family).distinct()), lines, percent)
    groups = materialize_result(lambda: connected_groups(links)).withColumnRenamed("item", "hash")

    placed = runs.join(groups, "hash", "left").join(groups.select(F.col("hash").alias("head"), F.col("root").alias("head_root")), "head", "left")
    left = placed.filter("hash <> head and coalesce(root, hash) <> coalesce(head_root, head)")
    several = left.groupBy("hash").agg(F.min(F.coalesce("root", "hash")).alias("root"), F.sort_array(F.collect_set("key")).alias("keys")).filter("size(keys) > 1")
    couples = F.flatten(F.transform("keys", lambda x, i: F.transform(F.slice("keys", i + 2, F.size("keys")), lambda y: F.xxhash64(x, y))))
    couples = materialize(several.select("hash", "root", F.explode(couples).alias("key")))
    heads = couples.groupBy("key").agg(F.min(F.struct("hash", "root")).alias("head"), F.max("hash").alias("last")).filter("head.hash <> last")
    more = couples.join(heads, "key").filter("root <> head.root").select(F.col("head.hash").alias("a"), F.col("hash").alias("b")).distinct()
    return connected_groups(links.unionByName(_verified(materialize(more), lines, percent)))


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """Lines to remove: ``row`` (document key) and ``places`` (line numbers from 0), one row per document that has any.

    A line repeats if an earlier one, by document id, key and place, is in its group. Null ids come last. Rows repeated in
    full are one document here: all of them lose and keep the same lines.
    """
    lines = _lines(docs, doc_id, text)
    groups = materialize_result(lambda: line_groups(lines.filter(F.col("words") >= LEAST_WORDS), percent))
    where = materialize(lines.select("doc_id", "row", "place", "hash").join(broadcast_if_small(groups.withColumnRenamed("item", "hash")), "hash", "left")
                        .select("row", "place", F.coalesce("root", "hash").alias("group"),
                                F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row", "place").alias("order")))
    first = where.groupBy("group").agg(F.min("order").alias("first"), F.count("*").alias("n")).filter("n > 1").select("group", "first")
    return where.join(first, "group").filter("order <> first").groupBy("row").agg(F.sort_array(F.collect_set("place")).alias("places"))


def remove_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """Documents without repeated lines: all columns of each row, the text rebuilt from the lines that stay.

    A document that loses every line with words in it is dropped, as all it said is said elsewhere. Null and empty texts, and
    documents that lose nothing, stay as they are.
    """
    dropped = broadcast_if_small(materialize_result(lambda: repeated_lines(docs, doc_id, text, percent)), 20_000)
    packed = docs.select(F.struct(*docs.columns).alias("kept"), F.col(text).alias("text"), document_key(F.col(doc_id), F.col(text)).alias("row"))
    left = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("places", i))
    joined = packed.join(dropped, "row", "left").withColumn("text", F.when(F.col("places").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")))
    joined = joined.filter(F.col("places").isNull() | F.col("text").rlike(r"[\p{L}\p{N}]"))
    return joined.select(*(F.col("text").alias(c) if c == text else F.col("kept")[c].alias(c) for c in docs.columns))
