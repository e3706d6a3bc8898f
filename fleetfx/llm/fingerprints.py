"""Document fingerprints that tell how much two versions differ, with SQL functions only.

A text's passages are hashed into an invertible Bloom lookup table: each digest
is added to three of 24 cells that keep a count and two exclusive-or sums.
Subtracting the tables of two texts cancels what they share, and peeling off
cells with one digest left recovers those that differ.  Where too many differ
to be recovered, the digests are dealt to four tables and those are compared,
as often as needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfx.llm.ranks import with_rank
from fleetfx.llm.scratch import Scratch

# Parts of a line that end at the first end of a sentence, or word that ends in a vowel, after 150 characters.  As the
# text itself says where to cut, a change moves the cuts beside it only.  Other stretches are cut after 400.
PASSAGES = r"[^\n]{150,399}?(?:[.!?]|[aeiou](?= )|(?![^\n]))|[^\n]{1,400}"

# The lower 24 bits of a digest name its cells, one in each third.
_CELLS = f"array({', '.join(f'{1 << i}L' for i in range(24))})"

_TABLE = f"""transform({_CELLS}, i -> aggregate({{digests}}, named_struct('key', 0L, 'check', 0L, 'n', 0),
    (cell, x) -> IF((x & i) = 0, cell,
        named_struct('key', cell.key ^ x, 'check', cell.check ^ xxhash64(x), 'n', cell.n + 1))))"""

_MINUS = """zip_with({a}, {b}, (p, q) -> named_struct('key', p.key ^ q.key, 'check', p.check ^ q.check, 'n', p.n - q.n))"""

# Number of digests recovered from a difference of tables, or -1 if some can't be. Steps alternate between finding
# cells with a single digest and taking those digests out of all cells, until no such cell is left.
_PEEL = f"""aggregate(sequence(1, 24),
    named_struct('cells', {{cells}}, 'found', 0, 'single', cast(array() as array<struct<key:bigint,check:bigint,n:int>>), 'over', false),
    (s, step) -> CASE WHEN s.over THEN s
        WHEN size(s.single) = 0 THEN aggregate(
            array(array_distinct(filter(s.cells, x -> abs(x.n) = 1 AND x.check = xxhash64(x.key)))), s,
            (t, single) -> named_struct('cells', t.cells, 'found', t.found, 'single', single, 'over', size(single) = 0))
        ELSE named_struct('cells', zip_with(s.cells, {_CELLS}, (cell, i) -> aggregate(s.single, cell,
                (c, x) -> IF((x.key & i) = 0, c,
                    named_struct('key', c.key ^ x.key, 'check', c.check ^ x.check, 'n', c.n - x.n)))),
            'found', s.found + size(s.single), 'single', filter(s.single, x -> false), 'over', false) END,
    s -> IF(forall(s.cells, x -> x.n = 0 AND x.key = 0), s.found, -1))"""


def _own_cells(hashed: Column) -> Column:
    """A hash whose lower 24 bits are replaced by one set bit in each third, taken from nine of them."""
    thirds = [F.call_function("shiftleft", F.lit(1 << 8 * k).cast("long"), F.shiftright(hashed, 3 * k).bitwiseAND(7).cast("int")) for k in range(3)]
    return hashed.bitwiseAND(F.lit(-(1 << 24)).cast("long")).bitwiseOR(thirds[0]).bitwiseOR(thirds[1]).bitwiseOR(thirds[2])


def passage_digests(text: Column) -> Column:
    """Distinct hashes of the text's passages."""
    hashes = F.transform(F.regexp_extract_all(text, F.lit(PASSAGES), F.lit(0)), lambda x: F.xxhash64(x))
    return F.array_distinct(F.transform(hashes, _own_cells))


def lookup_table(digests: str) -> Column:
    """The 24 cells for a column of digests."""
    return F.expr(_TABLE.format(digests=digests))


def differing(a: str, b: str, cells_a: str, cells_b: str) -> Column:
    """How many digests of columns ``a`` and ``b`` are in one of them only, from their tables."""
    first = _PEEL.format(cells=_MINUS.format(a=cells_a, b=cells_b))
    part = "filter(t.{side}, x -> (shiftright(x, 24 + 2 * level) & 3) = part)"
    deal = f"""flatten(transform(s.failed, t -> transform(sequence(0, 3),
        part -> named_struct('a', {part.format(side="a")}, 'b', {part.format(side="b")}))))"""
    retry = _PEEL.format(cells=_MINUS.format(a=_TABLE.format(digests="t.a"), b=_TABLE.format(digests="t.b")))
    return F.expr(f"""aggregate(sequence(0, 19),
        transform(array({first}), n -> named_struct('found', greatest(n, 0),
            'failed', IF(n < 0, array(named_struct('a', {a}, 'b', {b})), filter(array(named_struct('a', {a}, 'b', {b})), x -> false))))[0],
        (s, level) -> IF(size(s.failed) = 0, s,
            aggregate(transform({deal}, t -> named_struct('t', t, 'n', {retry})),
                named_struct('found', s.found, 'failed', filter(s.failed, x -> false)),
                (r, x) -> named_struct('found', r.found + greatest(x.n, 0), 'failed', IF(x.n < 0, concat(r.failed, array(x.t)), r.failed)))),
        s -> s.found)""")


def likeness(different: Column, size_a: Column, size_b: Column) -> Column:
    """Shared digests by all digests of two texts, from the number that differ; 1 for two empty texts."""
    both = size_a + size_b
    return F.when(both == 0, 1.0).otherwise((both - different) / (both + different))


def _table_text(cells: str) -> Column:
    return F.array_join(F.transform(cells, lambda x: F.concat(x["n"].cast("string"), F.lit(":"), F.hex(x["key"]))), " ")


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint each document, an edited version and the next document by doc_id.

    The edited version replaces the last half of the text (rounded down) by
    as many characters from the start of the next document; the first document
    follows the last.  Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next.  A null text counts as
    empty.  Rows that repeat a doc_id count as one document with the smallest
    of their texts; a null doc_id is an id like others and comes first.  Other
    columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "fingerprints")
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    lengths = texts.groupBy("doc_id").agg(F.max(F.length("text")).alias("most"))
    ranked = scratch.save(with_rank(lengths, [], ["doc_id"], "rank", scratch))
    n = max(1, ranked.count())
    # Each document gives its start to the one before it.
    before = ranked.select(F.col("doc_id").alias("to_id"), F.col("most"), F.pmod(F.col("rank") + 1, F.lit(n)).alias("next_rank"))
    gives = ranked.select("doc_id", "rank").join(before, F.col("rank") == F.col("next_rank")).select(F.col("doc_id").alias("from_id"), "to_id", "most")
    # Ids as text, the null id as an empty one: with such a key, whole texts are shuffled once for all steps.
    key = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias("key")
    own = texts.groupBy(key("doc_id")).agg(F.min("text").alias("text"))
    given = own.join(gives.select(key("from_id"), "to_id", "most"), "key").select(
        key("to_id"), F.expr("substring(text, 1, cast(most div 2 as int))").alias("head"), passage_digests(F.col("text")).alias("next")
    )
    half = F.expr("cast(length(text) div 2 as int)")
    edited = F.concat(F.expr("substring(text, 1, length(text) - cast(length(text) div 2 as int))"), F.substring(F.col("head"), F.lit(1), half))
    digests = (
        own.join(given, "key")
        .select(F.when(F.col("key") != "", F.col("key")).cast("long").alias("doc_id"), F.length("text").cast("long").alias("n_chars"), "text", edited.alias("edited"), "next")
        .select(
            "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "next",
            passage_digests(F.col("text")).alias("own"), passage_digests(F.col("edited")).alias("edited"),
        )
    )
    tables = scratch.save(digests).select("*", *[lookup_table(c).alias(f"{c}_cells") for c in ("own", "edited", "next")])

    def near(other: str) -> Column:
        return likeness(differing("own", other, "own_cells", f"{other}_cells"), F.size("own"), F.size(other))

    return tables.select(
        "doc_id", "n_chars", "edited_sha256", _table_text("own_cells").alias("fingerprint"),
        _table_text("edited_cells").alias("edited_fingerprint"), near("edited").alias("near_edited"), near("next").alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited version and with the next document."""
    return compare_with_next(spark.read.parquet(f"{tables_dir}/documents.parquet"))
