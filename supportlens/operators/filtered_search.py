"""BM25 search among the chunks of one group, such as a ticket category.

Chunks are dealt into blocks of the same group, and questions into batches. A
floor for a question's k-th best score tells which of its terms can lift a chunk
that high; blocks without such a term are skipped. Each task scores a batch of
questions against a block and gives out at most ``k`` chunks for each. Questions
share the sums over the terms that are common in the block, and look up only
the few chunks that hold one of their other terms.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from supportlens.functions.columns import tokens
from supportlens.operators.postings import corpus_stats, count_terms, rarity, term_weights
from supportlens.session import stored

#: Scores are ranked after rounding to this many decimals, so sums of equal
#: parts taken in a different order still tie and fall back to chunk_id.
RANK_DECIMALS = 9
BLOCK_CHUNKS = 32_768
_BATCH_SETS = 131_072
_PLACE = ["group", "block"]
_MARGIN = 2 * 10.0 ** -RANK_DECIMALS
_FOUND = pa.schema({"set": pa.binary(), "chunk_id": pa.string(), "score": pa.float64()})


def group_postings(chunks: DataFrame, block_size: int = BLOCK_CHUNKS) -> DataFrame:
    """Terms of all chunks, by group and block: ``term, group, block, chunk_id, weight, chunks``.

    ``chunks`` has ``chunk_id, group, text`` and one row for each id. Term rarity and
    mean length are those of all chunks, whatever their group. Chunks without a group
    can't be found.
    """
    words = tokens("text")
    read = stored(chunks.select(
        "chunk_id", "group", F.array_join(words, " ").alias("text"), F.size(words).alias("chunk_len")))
    blocks = read.groupBy("group").agg(F.ceil(F.count("*") / F.lit(block_size)).alias("blocks"))
    placed = read.join(blocks, "group", "left").withColumn("block", F.pmod(F.xxhash64("chunk_id"), F.col("blocks")))
    stats = corpus_stats(read.withColumnRenamed("chunk_len", "n_tokens"))
    return term_weights(count_terms(placed.drop("blocks")), stats).select(
        "term", *_PLACE, "chunk_id", "weight", "chunks")


def _ranked(scores: DataFrame, k: int, key: str = "set", score: str = "score") -> DataFrame:
    order = Window.partitionBy(key).orderBy(F.round(score, RANK_DECIMALS).desc(), "chunk_id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _first(found: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Where the ``k`` best of the found chunks are, best first; equal scores go by number."""
    at = np.arange(len(found))
    if len(found) > k:
        at = np.flatnonzero(scores >= np.partition(scores, -k)[-k] - _MARGIN)
    return at[np.lexsort((found[at], -np.round(scores[at], RANK_DECIMALS)))[:k]]


class _Block:
    """The chunks of a block by term. Chunks are numbered by id, terms from the most common on."""

    def __init__(self, postings: pa.Table, common_share: float):
        ids = postings["chunk_id"].combine_chunks().dictionary_encode()
        order = pc.sort_indices(ids.dictionary)
        self.ids = ids.dictionary.take(order)
        number = np.empty(len(order), np.int64)
        number[order.to_numpy()] = np.arange(len(order))
        terms = postings["term"].combine_chunks().dictionary_encode()
        codes = terms.indices.to_numpy()
        sizes = np.bincount(codes, minlength=len(terms.dictionary))
        by_size = np.argsort(-sizes, kind="stable")
        self.terms = terms.dictionary.take(pa.array(by_size))
        place = np.empty(len(by_size), np.int64)
        place[by_size] = np.arange(len(by_size))
        by_term = np.argsort(place[codes], kind="stable")
        self.owner = number[ids.indices.to_numpy()][by_term]
        self.weights = postings["weight"].to_numpy()[by_term]
        self.sizes = sizes[by_size]
        self.bounds = np.concatenate([[0], self.sizes.cumsum()])
        self.common = int(np.searchsorted(-self.sizes, -common_share * len(self.ids), side="right"))
        self.sums = [((), np.zeros(len(self.ids)))]
        self.leaders: tuple = (None, None)

    def weigh(self, terms: np.ndarray, rarity: np.ndarray) -> None:
        """Turn weights into score parts, given the rarity of the terms asked for."""
        factors = np.zeros(len(self.terms))
        factors[terms] = rarity
        self.weights = self.weights * np.repeat(factors, self.sizes)

    def held(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        at = slice(self.bounds[term], self.bounds[term + 1])
        return self.owner[at], self.weights[at]

    def shared(self, terms: tuple[int, ...]) -> np.ndarray:
        """Scores of all chunks by common terms, going on from the sums of the last question."""
        while self.sums[-1][0] != terms[: len(self.sums[-1][0])]:
            self.sums.pop()
        for n in range(len(self.sums[-1][0]), len(terms)):
            total = self.sums[-1][1].copy()
            owner, parts = self.held(terms[n])
            total[owner] += parts
            self.sums.append((terms[: n + 1], total))
        return self.sums[-1][1]

    def best(self, common: tuple[int, ...], rare: list[int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best chunks and their scores.

        A chunk without a rare term can only be among them if it is among the best by common terms.
        """
        scores = self.shared(common)
        if self.leaders[0] != common:
            found = np.flatnonzero(scores)
            self.leaders = common, found[_first(found, scores[found], k)]
        found = self.leaders[1]
        if rare:
            scores, held = scores.copy(), [found]
            for owner, parts in map(self.held, rare):
                scores[owner] += parts
                held.append(owner)
            found = np.sort(np.concatenate(held))
            found = found[np.append(True, found[1:] != found[:-1])] if len(found) else found
            found = found[_first(found, scores[found], k)]
        return found, scores[found]


def _scored(pairs: DataFrame, asked: DataFrame, postings: DataFrame, k: int, common_share: float) -> DataFrame:
    """The best chunks of each given block for its set: ``set, chunk_id, score``.

    ``pairs`` has ``set, group, block``; ``asked`` has the terms of each set.
    """
    batches = max(1, -(-asked.select("set").distinct().count() // _BATCH_SETS))
    terms = asked.groupBy("set").agg(
        F.first("floor").alias("floor"), F.collect_list(F.struct("term", "rarity")).alias("asked"))
    questions = pairs.join(terms, "set").withColumn("batch", F.pmod(F.xxhash64("set"), F.lit(batches)))
    copies = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(batches - 1).cast("bigint")))
    chunks = postings.where("group is not null").select(*_PLACE, "chunk_id", "term", "weight", copies.alias("batch"))

    def score(batch: pa.Table, chunks: pa.Table) -> pa.Table:
        if not batch.num_rows or not chunks.num_rows:
            return _FOUND.empty_table()
        block = _Block(chunks, common_share)
        wanted = batch["asked"].combine_chunks()
        entries = pc.list_flatten(wanted)
        codes = pc.fill_null(pc.index_in(entries.field("term"), block.terms), -1).to_numpy()
        block.weigh(codes[codes >= 0], entries.field("rarity").to_numpy()[codes >= 0])
        ends = np.cumsum(pc.list_value_length(wanted).to_numpy())
        questions = []
        for i, own in enumerate(np.split(codes, ends[:-1])):
            own = np.sort(own[own >= 0])
            split = np.searchsorted(own, block.common)
            questions.append((tuple(own[:split].tolist()), own[split:].tolist(), i))
        rows, found, scores = [], [], []
        floors = batch["floor"].to_numpy()
        for common, rare, i in sorted(questions):
            best, reached = block.best(common, rare, k)
            high = reached >= floors[i]
            rows.append(np.full(high.sum(), i))
            found.append(best[high])
            scores.append(reached[high])
        return pa.table([batch["set"].take(pa.array(np.concatenate(rows))),
                         block.ids.take(pa.array(np.concatenate(found))), np.concatenate(scores)], schema=_FOUND)

    place = [*_PLACE, "batch"]
    return questions.groupBy(*place).cogroup(chunks.groupBy(*place)).applyInArrow(
        score, "set binary, chunk_id string, score double")


def top_k_in_group(questions: DataFrame, postings: DataFrame, k: int = 5, common_share: float = 0.05) -> DataFrame:
    """The ``k`` best chunks of its own group for each question: ``key, rank, chunk_id, score``.

    ``questions`` has ``key, group, text``; ``postings`` has the columns that
    ``group_postings`` gives and is read twice. Only chunks with a term of the question
    count; scores are ranked after rounding to 9 decimals, then by chunk id. Questions of
    a group with the same terms are answered once. Terms in at least ``common_share`` of a
    block's chunks are added up for the whole block, once for questions that share them.
    """
    words = F.array_sort(F.array_distinct(tokens("text")))
    keyed = questions.where("group is not null").select("key", "group", words.alias("terms")).withColumn(
        "set", F.unhex(F.md5(F.concat_ws(" ", F.col("group"), F.lit("\n"), F.col("terms")))))
    sets = stored(keyed.dropDuplicates(["set"]).select("set", "group", F.explode("terms").alias("term")))
    postings = postings.join(stored(sets.select("term").distinct()), "term", "left_semi")
    held = stored(postings.groupBy("term", *_PLACE).agg(
        F.count("*").alias("n"), F.max("weight").alias("top"), F.first("chunks").alias("chunks")))
    rare = held.groupBy("term").agg(rarity(F.first("chunks"), F.sum("n")).alias("rarity"))
    # The best chunks of k blocks are k chunks, so the k-th of them is a floor.
    tops = held.groupBy("term", "group").agg(F.sort_array(F.collect_list("top"), asc=False).alias("tops")).join(
        rare, "term").select("term", "group", "rarity", (F.col("rarity") * F.get("tops", F.lit(0))).alias("top"),
                             (F.col("rarity") * F.coalesce(F.get("tops", F.lit(k - 1)), F.lit(0.0))).alias("kth"))
    # Terms from the least on, as long as all of them together stay below the floor, bring in no chunks.
    own = Window.partitionBy("set")
    running = F.sum("top").over(own.orderBy("top", "term"))
    asked = stored(
        sets.join(tops, ["term", "group"]).withColumn("floor", F.max("kth").over(own) - _MARGIN)
        .withColumn("leads", running >= F.col("floor")).select("set", "group", "term", "rarity", "floor", "leads"))
    pairs = asked.where("leads").join(held, ["term", "group"]).select("set", *_PLACE).distinct()
    found = _ranked(_scored(pairs, asked, postings, k, common_share), k)
    return keyed.select("key", "set").join(found, "set").select("key", F.col("rank").cast("int").alias("rank"), "chunk_id", "score")


def resolution_suggestions(tickets: DataFrame, k: int = 5) -> DataFrame:
    """Solved tickets of the same category whose descriptions are most like each open ticket's.

    ``tickets`` are ticket records. Open tickets have neither a resolution nor a
    resolved time. Categories are compared trimmed and in lower case.
    """
    columns = ["ticket_id", "category", "description", "resolved", "resolution"]
    known = tickets.where("ticket_id is not null and description is not null")
    first = known.groupBy("ticket_id").agg(F.min(F.struct("path", *columns)).alias("t"))
    rows = stored(first.select("t.*").withColumn("group", F.lower(F.trim("category"))))
    solved = rows.where("resolution is not null")
    waiting = rows.where("resolution is null and resolved is null")
    chunks = solved.select(F.col("ticket_id").alias("chunk_id"), "group", F.col("description").alias("text"))
    questions = waiting.select(F.col("ticket_id").alias("key"), "group", F.col("description").alias("text"))
    found = top_k_in_group(questions, group_postings(chunks), k)
    answers = solved.select(F.col("ticket_id").alias("solved_ticket_id"), "resolution")
    return found.withColumnsRenamed({"key": "ticket_id", "chunk_id": "solved_ticket_id"}).join(
        answers, "solved_ticket_id").select("ticket_id", "rank", "solved_ticket_id", "score", "resolution")
