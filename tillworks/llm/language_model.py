"""Distributed training and scoring for a sharded trigram language model.

The model grows with the corpus, so it is never loaded on a single machine. It is range-partitioned
by key, with one trie file per shard (`tillworks.llm.ngram_trie`). During scoring, each slice of
texts sends its distinct trigrams to their shards and receives three bytes per trigram. Slices
pre-aggregate counts before the shuffle, so a very common phrase costs one entry per slice.

Every word that meets the minimum count gets a unique id in a table. The most frequent words (the
head) are also broadcast. A slice assigns placeholder ids to its remaining words (the tail) and
resolves them with a join. Only trigrams that contain a tail word depend on that join.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.llm.array_files import open_arrays, save_arrays
from tillworks.llm.arrays import to_list_array, lengths_to_offsets, segment_sums
from tillworks.llm.ngram_tokens import (
    END,
    FIRST_WORD_ID,
    RARE,
    START,
    Trigrams,
    tokenize,
    extract_centred_trigrams,
    dilate_mask,
    split_words,
)
from tillworks.llm.ngram_trie import WORD_BITS, Smoothing, Trie, decode_probabilities
from tillworks.llm.packed_shuffle import (
    BLOCK_SCHEMA,
    Route,
    shuffle_by_target,
    pack,
    iter_unpacked_blocks,
    unpack,
)
from tillworks.llm.workers import Batches, map_batches, text_slices, sanitise_text
from tillworks.operators.joins import splittable_join
from tillworks.storage.files import full_uri, resolve_hadoop_path
from tillworks.storage.scratch import materialize, replace_materialized

# Additive smoothing: applied to each distinct token, plus one extra entry for all unseen tokens.
PSEUDO_COUNT = 0.1

_SLICE_BYTES = 8 * 2**20
# Bounds the broadcast size. Longer words are resolved with the tail.
_MAX_HEAD_WORD_LENGTH = 48
# Bounds the broadcast list of shard boundaries. Beyond this limit, shards grow larger instead.
_MAX_SHARDS = 2**23
# Responses are routed by request id: slice and part in the high bits, trigram index in the low.
_POSITION_BITS = 31
# A slice's trigrams are split into two parts: those without a tail word and those with one.
_HEAD_PART, _TAIL_PART = range(2)
# Payload shuffled with each trigram key: the third word id, and a count or request id.
_PAYLOAD_DTYPE = np.dtype([("third", np.int32), ("value", np.int64)])
_WORD_COUNTS_SCHEMA = "word string, count long"
_WORDS_SCHEMA = f"{_WORD_COUNTS_SCHEMA}, id long, backoff double"
_SUMMARY_FILE = "summary.arrow"
# Words are never empty, so the empty string is a safe end-of-text sentinel.
_END_WORD = ""


@dataclass(frozen=True)
class Vocabulary:
    """The head ``words`` and their ``ids``, plus run-length encoded counts for all ids.

    Ids are assigned by descending count, so ids between consecutive ``offsets`` share one entry in
    ``counts``. N tokens have fewer than sqrt(2 * N) distinct counts, so both arrays stay small.
    """

    words: pa.Array
    ids: np.ndarray
    offsets: np.ndarray
    counts: np.ndarray
    distinct_tokens: int

    @property
    def first_stand_in(self) -> int:
        return int(self.ids.max(initial=RARE)) + 1

    @property
    def train_tokens(self) -> int:
        return int(self.counts @ np.diff(self.offsets) - self.counts[START])

    @property
    def smoothed_total(self) -> float:
        return self.train_tokens + PSEUDO_COUNT * (self.distinct_tokens + 1)

    @property
    def rare_probability(self) -> float:
        """The total unigram probability of all rare and unseen words."""
        vocab_size = self.offsets[-1] - FIRST_WORD_ID + (self.counts[END] > 0)
        pseudo_counts = PSEUDO_COUNT * (self.distinct_tokens - vocab_size + 1)
        return (self.counts[RARE] + pseudo_counts) / self.smoothed_total

    def count_of(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.offsets, ids, "right") - 1]


@dataclass(frozen=True)
class Shards:
    """A model's shard files. Each covers the range from its first key up to the next shard's."""

    folder: str
    first_keys: np.ndarray

    def file(self, shard: int) -> str:
        return f"{self.folder}/trie-{self.first_keys[shard]:016x}.arrow"

    def route(self, spark: SparkSession) -> Route:
        """Return a route that range-partitions trigram keys across the shards."""
        boundaries_bc = spark.sparkContext.broadcast(self.first_keys[1:])

        def get_shard_ids(keys: np.ndarray) -> np.ndarray:
            return np.searchsorted(boundaries_bc.value, keys, "right")

        return Route(get_shard_ids, len(self.first_keys), value_type=_PAYLOAD_DTYPE)


@dataclass(frozen=True)
class TrigramModel:
    """A trained model, as returned by `train_trigram_model`.

    ``words`` holds each word's count, id and backoff weight to unigrams. ``backoffs`` holds the
    same weights for the head, indexed by id.
    """

    words: DataFrame
    vocabulary: Vocabulary
    backoffs: np.ndarray
    shards: Shards

    @classmethod
    def open(cls, spark: SparkSession, model_dir: str) -> "TrigramModel":
        """Load the model that `train_trigram_model` wrote to ``model_dir``."""
        model_uri = full_uri(spark, model_dir)
        words, *arrays = open_arrays(f"{model_uri}/{_SUMMARY_FILE}")
        ids, offsets, counts, (n_distinct,), backoffs, first_keys = (
            x.to_numpy() for x in arrays
        )
        return cls(
            spark.read.schema(_WORDS_SCHEMA).parquet(f"{model_dir}/words"),
            Vocabulary(words, ids, offsets, counts, int(n_distinct)),
            backoffs,
            Shards(model_uri, first_keys),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        Both scores are log10 probabilities of the whole text, including its end token: ``score``
        uses the full model and ``base_score`` uses unigrams only. A token is known if it occurred
        in training. Null or blank text consists of just the end token. Duplicate rows and rows
        with a null id are each scored, and empty input gives an empty result.
        """
        slices, n_slice_ids = _renumber_slices(
            _materialize_slices(docs, self.vocabulary)
        )
        tail_lookup = materialize(
            _lookup_tail_words(slices, self.words, self.vocabulary)
        )
        responses = self._look_up(slices, tail_lookup, n_slice_ids)
        return self._score_ids(
            slices.drop("tail").join(tail_lookup, "slice", "left"), responses
        )

    def _look_up(
        self, slices: DataFrame, tail_lookup: DataFrame, n_slice_ids: int
    ) -> DataFrame:
        """Return blocks with the probability codes of each slice's distinct trigrams."""
        shards_bc = slices.sparkSession.sparkContext.broadcast(self.shards)
        request_route = self.shards.route(slices.sparkSession)
        response_route = Route(
            lambda request_ids: request_ids >> (_POSITION_BITS + 1), n_slice_ids
        )

        def pack_requests(
            trigrams: Trigrams, counts: np.ndarray, base_id: int
        ) -> pa.RecordBatch:
            return _route_trigrams(
                request_route, trigrams, base_id + np.arange(len(counts))
            )

        def query_shards(batches: Batches) -> Batches:
            for shard, keys, payloads in iter_unpacked_blocks(batches, _PAYLOAD_DTYPE):
                codes = Trie.open(shards_bc.value.file(shard)).look_up(
                    keys, payloads["third"]
                )
                yield response_route.send(payloads["value"], codes)

        requests = shuffle_by_target(
            request_route.relay(
                _build_trigram_blocks(
                    slices, tail_lookup, self.vocabulary, pack_requests
                )
            )
        )
        return response_route.relay(map_batches(requests, query_shards, BLOCK_SCHEMA))

    def _score_ids(self, slices: DataFrame, responses: DataFrame) -> DataFrame:
        counts = self.vocabulary.count_of(np.arange(self.vocabulary.first_stand_in))
        head_stats_bc = slices.sparkSession.sparkContext.broadcast(
            (counts, self.backoffs)
        )
        total = self.vocabulary.smoothed_total
        rare_probability = self.vocabulary.rare_probability

        def score_group(slice_row: pa.Table, responses: pa.Table) -> pa.Table:
            return _score_slice(
                slice_row, responses, *head_stats_bc.value, total, rare_probability
            )

        schema = (
            "doc_id long, n_tokens long, n_known long, base_score double, score double"
        )
        cogrouped = slices.groupBy("slice").cogroup(responses.groupBy("target"))
        return cogrouped.applyInArrow(score_group, schema)


def train_trigram_model(
    docs: DataFrame,
    model_dir: str,
    smoothing: Smoothing = Smoothing(),
    max_words: int = 2**20,
    shard_tokens: int = 2**21,
) -> TrigramModel:
    """Train on all tokens in ``docs`` and write the model to a new directory shared by executors.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end token per text. Words that
    meet ``smoothing.min_count`` get their own id in n-grams; the rest share a single rare class.
    Up to ``max_words`` words are broadcast, which does not affect scores. Each shard is built from
    about ``shard_tokens`` tokens, using roughly 100 bytes of memory per token. Duplicate rows are
    counted each time. A model trained on empty input scores every text as 0.
    """
    spark = docs.sparkSession
    texts = docs.select(sanitise_text("text").alias("text"))
    partial_counts = map_batches(texts, _count_words, _WORD_COUNTS_SCHEMA)
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    in_vocab = (F.col("word") != _END_WORD) & (F.col("count") >= smoothing.min_count)
    vocab_df = _assign_word_ids(word_counts.filter(in_vocab))
    vocabulary = _build_vocabulary(word_counts, vocab_df, max_words)

    shards = Shards(
        full_uri(spark, model_dir), _compute_shard_boundaries(vocabulary, shard_tokens)
    )
    file_system, model_path = resolve_hadoop_path(spark, model_dir)
    if file_system.exists(resolve_hadoop_path(spark, f"{model_dir}/words")[1]):
        raise FileExistsError(f"{model_dir} holds a model already.")
    file_system.mkdirs(model_path)
    mass_df = _build_tries(texts, vocab_df, vocabulary, shards, smoothing)
    built_shard_ids = mass_df.select("shard").distinct().toArrow()["shard"].to_numpy()
    first_keys = shards.first_keys[np.sort(built_shard_ids)]
    if len(built_shard_ids) == 0:
        empty = np.zeros(0, np.int64)
        first_keys = shards.first_keys
        Trie.build(empty, empty, empty, vocabulary.count_of, smoothing)[0].save(
            shards.file(0)
        )

    head_mass = (
        mass_df.filter(F.col("id") < vocabulary.first_stand_in)
        .toArrow()
        .sort_by("shard")
    )
    _, ids, bigram_mass = (column.to_numpy() for column in head_mass.columns)
    backoffs = 1.0 - np.bincount(ids, bigram_mass, minlength=vocabulary.first_stand_in)
    vocab_df = vocab_df.join(
        mass_df.groupBy("id").agg((1 - F.sum("spent")).alias("backoff")), "id"
    )
    rare_columns = {"id": F.lit(RARE), "backoff": F.lit(float(backoffs[RARE]))}
    rare_df = word_counts.filter(~in_vocab).withColumns(rare_columns)
    vocab_df.unionByName(rare_df).write.parquet(f"{model_dir}/words")

    vocab_stats = (
        vocabulary.offsets,
        vocabulary.counts,
        np.array([vocabulary.distinct_tokens]),
    )
    summary = [vocabulary.words, vocabulary.ids, *vocab_stats, backoffs, first_keys]
    save_arrays(f"{shards.folder}/{_SUMMARY_FILE}", summary)
    return TrigramModel.open(spark, model_dir)


def _slice_batches(batches: Batches) -> Batches:
    for batch in batches:
        for row_slice in text_slices(batch["text"], _SLICE_BYTES):
            yield batch[row_slice]


def _materialize_slices(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    head_vocab = vocabulary.words, vocabulary.ids, vocabulary.first_stand_in
    head_vocab_bc = docs.sparkSession.sparkContext.broadcast(head_vocab)

    def encode(batches: Batches) -> Batches:
        for texts in _slice_batches(batches):
            tokens = tokenize(texts["text"], *head_vocab_bc.value)
            columns = (
                _to_single_list_array(texts["doc_id"]),
                [pack(tokens.ids)],
                _to_single_list_array(tokens.tail),
            )
            yield pa.record_batch(list(columns), names=["doc_ids", "tokens", "tail"])

    texts = docs.select(
        F.col("doc_id").cast("long"), sanitise_text("text").alias("text")
    )
    slices = map_batches(
        texts, encode, "doc_ids array<long>, tokens binary, tail array<string>"
    )
    return materialize(slices.withColumn("slice", F.monotonically_increasing_id()))


def _split_row_id(id_col: str) -> tuple[Column, Column]:
    """Split a `monotonically_increasing_id` into partition id and row index (the low 33 bits)."""
    return F.shiftright(id_col, 33), F.col(id_col) % 2**33


def _renumber_slices(slices: DataFrame) -> tuple[DataFrame, int]:
    """Return the slices with nearly contiguous ``slice`` ids, and their exclusive upper bound."""
    partition_id, row_index = _split_row_id("slice")
    n_partitions, stride = (
        1 + (x or 0) for x in slices.agg(F.max(partition_id), F.max(row_index)).first()
    )
    return (
        slices.withColumn("slice", partition_id * stride + row_index),
        n_partitions * stride,
    )


def _lookup_tail_words(
    slices: DataFrame, words: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Join tail words to ``words`` and collect the matches per ``slice`` into ``found``.

    Each match includes ``place``, the word's index in the slice's tail.
    """
    tail_words = slices.select("slice", F.posexplode("tail").alias("place", "word"))
    matched = splittable_join(
        tail_words, words.filter(~_is_head(vocabulary.first_stand_in)), ["word"]
    )
    entry = F.struct("place", *words.drop("word").columns)
    return matched.groupBy("slice").agg(F.collect_list(entry).alias("found"))


def _append_tail_values(
    head_values: np.ndarray,
    ids: np.ndarray,
    found: pa.ListScalar,
    field: str,
    default: float,
) -> np.ndarray:
    """Extend the id-indexed ``head_values`` with ``field`` for each placeholder in ``ids``."""
    tail_values = np.full(
        max(0, ids.max() + 1 - len(head_values)), default, head_values.dtype
    )
    if found.is_valid:
        tail_values[found.values.field("place").to_numpy()] = found.values.field(
            field
        ).to_numpy()
    return np.append(head_values, tail_values)


def _build_trigram_blocks(
    slices: DataFrame,
    tail_lookup: DataFrame,
    vocabulary: Vocabulary,
    pack_fn: Callable[[Trigrams, np.ndarray, int], pa.RecordBatch],
) -> DataFrame:
    """Build shuffle blocks for the head and tail parts of each slice.

    ``pack_fn`` is called with each part's trigrams, their counts and the first request id.
    """
    first_placeholder = vocabulary.first_stand_in

    def unpack_slices(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for slice_id, tokens in zip(batch["slice"].to_pylist(), batch["tokens"]):
            ids = unpack(tokens.as_py(), np.int32)
            yield slice_id, ids, dilate_mask(ids >= first_placeholder)

    def pack_head(batches: Batches) -> Batches:
        for batch in batches:
            for slice_id, ids, has_tail in unpack_slices(batch):
                if not has_tail.all():
                    trigrams, counts = extract_centred_trigrams(
                        ids, ~has_tail
                    ).counted()
                    yield pack_fn(
                        trigrams, counts, (2 * slice_id + _HEAD_PART) << _POSITION_BITS
                    )

    def extract_tail_contexts(batches: Batches) -> Batches:
        """Keep each placeholder and two tokens on either side, covering all of its trigrams."""
        for batch in batches:
            for slice_id, ids, has_tail in unpack_slices(batch):
                if has_tail.any():
                    tokens = pack(ids[dilate_mask(has_tail)])
                    yield pa.record_batch({"slice": [slice_id], "tokens": [tokens]})

    def pack_tail(batches: Batches) -> Batches:
        for batch in batches:
            for (slice_id, ids, has_tail), found in zip(
                unpack_slices(batch), batch["found"]
            ):
                trigrams, counts = extract_centred_trigrams(ids, has_tail).counted()
                id_map = _append_tail_values(
                    np.arange(first_placeholder), ids, found, "id", RARE
                )
                base_id = (2 * slice_id + _TAIL_PART) << _POSITION_BITS
                yield pack_fn(trigrams.renamed(id_map), counts, base_id)

    slices = slices.select("slice", "tokens")
    contexts = map_batches(slices, extract_tail_contexts, "slice long, tokens binary")
    tail_blocks = map_batches(
        contexts.join(tail_lookup, "slice", "left"), pack_tail, BLOCK_SCHEMA
    )
    return map_batches(slices, pack_head, BLOCK_SCHEMA).union(tail_blocks)


def _route_trigrams(
    route: Route, trigrams: Trigrams, values: np.ndarray
) -> pa.RecordBatch:
    payloads = np.empty(len(values), _PAYLOAD_DTYPE)
    payloads["third"], payloads["value"] = trigrams.thirds, values
    return route.send(trigrams.pairs, payloads)


def _to_single_list_array(values: pa.Array) -> pa.ListArray:
    return to_list_array(np.array([0, len(values)]), values)


def _count_words(batches: Batches) -> Batches:
    for texts in _slice_batches(batches):
        words = split_words(texts["text"])
        yield pa.record_batch(
            {"word": words.distinct, "count": np.bincount(words.indices)}
        )
        yield pa.record_batch({"word": [_END_WORD], "count": [len(texts)]})


def _assign_word_ids(word_counts: DataFrame) -> DataFrame:
    """Add a contiguous ``id`` by descending count, starting at `FIRST_WORD_ID`."""
    sorted_df = word_counts.orderBy(F.desc("count"), "word")
    indexed_df = materialize(
        sorted_df.withColumn("row", F.monotonically_increasing_id())
    )
    partition_id, row_index = _split_row_id("row")
    sizes = (
        indexed_df.groupBy(partition_id.alias("task")).count().toArrow().sort_by("task")
    )
    offsets = FIRST_WORD_ID + lengths_to_offsets(sizes["count"].to_numpy())
    if offsets[-1] > np.iinfo(np.int32).max:
        raise OverflowError(f"{offsets[-1]} word ids do not fit 32 bits.")
    offsets_df = indexed_df.sparkSession.createDataFrame(
        pa.table([sizes[0], offsets[:-1]], ["task", "id"])
    )
    joined_df = indexed_df.withColumn("task", partition_id).join(
        F.broadcast(offsets_df), "task"
    )
    return joined_df.select("word", "count", (F.col("id") + row_index).alias("id"))


def _is_head(id_limit: int) -> Column:
    is_short = F.octet_length("word") <= _MAX_HEAD_WORD_LENGTH
    return is_short & F.col("id").between(FIRST_WORD_ID, id_limit - 1)


def _build_vocabulary(
    word_counts: DataFrame, vocab_df: DataFrame, max_words: int
) -> Vocabulary:
    totals = (
        F.count("*"),
        F.sum("count"),
        F.sum(F.when(F.col("word") == _END_WORD, F.col("count"))),
    )
    n_distinct, n_tokens, n_texts = (
        total or 0 for total in word_counts.agg(*totals).first()
    )

    histogram = vocab_df.groupBy("count").agg(F.count("*").alias("words")).toArrow()
    counts, sizes = (
        column.to_numpy() for column in histogram.sort_by([("count", "descending")])
    )
    counts = np.append([n_texts, n_texts, n_tokens - n_texts - counts @ sizes], counts)
    offsets = lengths_to_offsets(np.append([1] * FIRST_WORD_ID, sizes))
    head = vocab_df.filter(_is_head(FIRST_WORD_ID + max_words)).select(
        "word", F.col("id").cast("int")
    )
    words, ids = head.toArrow().columns
    return Vocabulary(
        words.combine_chunks(), ids.to_numpy(), offsets, counts, n_distinct
    )


def _compute_shard_boundaries(vocabulary: Vocabulary, shard_tokens: int) -> np.ndarray:
    """Return the start keys of ranges of about ``shard_tokens`` trigrams, aligned to bigrams.

    A frequent first word is split on its second word, assuming that words are independent.
    """
    token_offsets = lengths_to_offsets(vocabulary.counts * np.diff(vocabulary.offsets))

    def get_word_and_fraction(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        run = np.searchsorted(token_offsets, positions, "right") - 1
        word_index, remainder = np.divmod(
            positions - token_offsets[run], vocabulary.counts[run]
        )
        return vocabulary.offsets[run] + word_index, remainder / vocabulary.counts[run]

    step = max(shard_tokens, token_offsets[-1] // _MAX_SHARDS)
    first_ids, fractions = get_word_and_fraction(
        np.arange(step, token_offsets[-1], step)
    )
    second_ids, _ = get_word_and_fraction(
        (fractions * token_offsets[-1]).astype(np.int64)
    )
    return np.unique(np.append(0, first_ids << WORD_BITS | second_ids))


def _build_tries(
    texts: DataFrame,
    vocab_df: DataFrame,
    vocabulary: Vocabulary,
    shards: Shards,
    smoothing: Smoothing,
) -> DataFrame:
    """Build and write each shard's trie.

    Returns the total discounted bigram probability (``spent``) per ``shard`` and first-word ``id``.
    """
    sc = texts.sparkSession.sparkContext
    counts_only = replace(
        vocabulary, words=pa.array([], pa.string()), ids=np.zeros(0, np.int32)
    )
    count_fn_bc = sc.broadcast(counts_only.count_of)
    shards_bc = sc.broadcast(shards)
    route = shards.route(texts.sparkSession)

    def pack_counts(
        trigrams: Trigrams, counts: np.ndarray, base_id: int
    ) -> pa.RecordBatch:
        return _route_trigrams(route, trigrams, counts)

    def build_shard(
        shard: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard_id, (trigrams, counts) = shard[0].as_py(), _merge_trigram_counts(batches)
        trie, ids, mass = Trie.build(*trigrams, counts, count_fn_bc.value, smoothing)
        trie.save(shards_bc.value.file(shard_id))
        yield pa.record_batch(
            {"shard": np.full(len(ids), shard_id), "id": ids, "spent": mass}
        )

    slices = _materialize_slices(texts.withColumn("doc_id", F.lit(None)), vocabulary)
    tail_lookup = _lookup_tail_words(slices, vocab_df.select("word", "id"), vocabulary)
    blocks = route.relay(
        _build_trigram_blocks(slices, tail_lookup, vocabulary, pack_counts)
    )
    mass_df = blocks.groupBy("target").applyInArrow(
        build_shard, "shard long, id long, spent double"
    )
    return replace_materialized(slices, mass_df)


def _merge_trigram_counts(batches: Batches) -> tuple[Trigrams, np.ndarray]:
    """Sum counts incrementally, so memory scales with distinct keys rather than with blocks."""
    totals = np.zeros(0, np.int64)
    trigrams = Trigrams(totals, totals)
    for _, keys, payloads in iter_unpacked_blocks(batches, _PAYLOAD_DTYPE):
        combined = Trigrams(
            np.append(trigrams.pairs, keys),
            np.append(trigrams.thirds, payloads["third"]),
        )
        (trigrams, inverse), counts = combined.distinct(), np.append(
            totals, payloads["value"]
        )
        totals = np.zeros(len(trigrams.pairs), np.int64)
        np.add.at(totals, inverse, counts)
    return trigrams, totals


def _lookup_token_codes(
    ids: np.ndarray, first_placeholder: int, responses: pa.Table
) -> np.ndarray:
    """Return the codes of the trigram centred on each token, read from the shard responses."""
    codes_by_part = np.empty((2, len(ids)), np.int32)
    for _, request_ids, values in iter_unpacked_blocks(responses.to_batches()):
        codes_by_part[
            request_ids >> _POSITION_BITS & 1, request_ids & (2**_POSITION_BITS - 1)
        ] = values
    has_tail = dilate_mask(ids >= first_placeholder)
    codes = np.empty(len(ids), np.int32)
    for part, mask in (_HEAD_PART, ~has_tail), (_TAIL_PART, has_tail):
        codes[mask] = codes_by_part[
            part, extract_centred_trigrams(ids, mask).distinct()[1]
        ]
    return codes


def _score_slice(
    slice_row: pa.Table,
    responses: pa.Table,
    head_counts: np.ndarray,
    head_backoffs: np.ndarray,
    smoothed_total: float,
    rare_probability: float,
) -> pa.Table:
    ids = unpack(slice_row["tokens"][0].as_py(), np.int32)
    found = slice_row["found"][0]
    codes = _lookup_token_codes(ids, len(head_counts), responses)
    bigram_discounted, bigram_backoff, trigram_discounted = decode_probabilities(codes)
    is_rare = (
        _append_tail_values(np.arange(len(head_counts)), ids, found, "id", RARE) == RARE
    )[ids]
    counts = _append_tail_values(head_counts, ids, found, "count", 0)
    backoffs = _append_tail_values(
        head_backoffs, ids, found, "backoff", head_backoffs[RARE]
    )
    p_word = (counts[ids] + PSEUDO_COUNT) / smoothed_total

    # A token's centred trigram starts with the bigram that predicts it, and predicts the next one.
    p_unigram = np.where(is_rare, rare_probability, p_word)
    previous_ids = np.roll(ids, 1)
    p_bigram = bigram_discounted + backoffs[previous_ids] * p_unigram
    p_trigram = np.roll(trigram_discounted, 1) + np.roll(bigram_backoff, 1) * p_bigram
    p_conditional = np.where(previous_ids == START, p_bigram, p_trigram).clip(max=1)

    is_token = ids != START
    offsets = np.append(np.flatnonzero(~is_token), len(ids))
    base_scores = segment_sums(np.log10(p_word) * is_token, offsets)
    columns = {
        "doc_id": slice_row["doc_ids"][0].values,
        "n_tokens": segment_sums(is_token, offsets),
        "n_known": segment_sums(is_token & (counts > 0)[ids], offsets),
        "base_score": base_scores,
        "score": base_scores
        + segment_sums(np.log10(p_conditional / p_unigram) * is_token, offsets),
    }
    return pa.table(columns)
