"""Distributed training and document scoring for a recurrent language model.

Documents are tokenized into words (`Words.between_spaces`) followed by an end token. The network in
`gru` predicts each token's *symbol* (word class). The most frequent words get dedicated symbols.
Other words share a symbol with similarly spelled words and split its probability in proportion to
their smoothed counts. Every word thus keeps its own probability, and the vocabulary table grows
with the corpus.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkreel.functions.columns import row_count
from linkreel.llm import arrays, vectors
from linkreel.llm.frames import select_id_and_text, prepare_workers, saved
from linkreel.llm.gru import END_SYMBOL, Architecture, Gru, Trainer
from linkreel.llm.words import Words, mix64

# Additive smoothing constant, which gives unseen words a nonzero probability.
SMOOTHING = 0.1
# Number of tokens a task buffers before counting, training or scoring.
_BUFFER_TOKENS = 2_000_000
_END_HASH = 0
_SCORES_SCHEMA = "doc_id long, n_tokens long, common_logs double, rare_words array<long>, symbol_logs double"


@dataclass(frozen=True)
class Vocabulary:
    """A size-limited summary of the word counts, broadcast to every task.

    ``common`` holds the ``count`` and ``symbol`` of the most frequent words, indexed by word.
    ``mass`` is the total smoothed count per symbol, including an allowance for one unseen word.
    """

    common: pd.DataFrame
    mass: np.ndarray
    tokens: int
    distinct_tokens: int


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the ``count`` of each ``word`` (a 64-bit hash) in its training data."""

    architecture: Architecture
    parameters: np.ndarray
    vocabulary: Vocabulary
    counts: DataFrame


def train_language_model(
    documents: DataFrame,
    architecture: Architecture = Architecture(),
    mixings: int = 4,
    learning_rate: float = 0.02,
    common_words: int = 1 << 18,
) -> LanguageModel:
    """Count words and train the model on all tokens, including those in duplicate rows.

    Uses iterative parameter mixing (McDonald et al., 2010). Documents are split into ``mixings``
    shards. For each shard, every task trains the current network on its partition, and the results
    are averaged, weighted by token count. The parameters therefore vary slightly with the input
    partitioning; the counts do not. ``common_words`` limits the number of broadcast counts and
    does not affect results.

    Null text is treated as empty. Empty input produces an untrained model with an empty vocabulary.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    texts = select_id_and_text(documents)
    count_words = partial(_count_words, symbols=architecture.symbols)
    counts = saved(
        texts.mapInArrow(count_words, "word long, symbol int, count long")
        .groupBy("word")
        .agg(F.min("symbol").alias("symbol"), F.sum("count").alias("count"))
    )
    vocabulary = _build_vocabulary(counts, architecture.symbols, common_words)
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)

    parameters = Gru.from_frequencies(architecture, vocabulary.mass).vector
    for shard_id in range(mixings):
        shard = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(mixings)) == shard_id)
        rate = learning_rate * (1 - shard_id / mixings)
        train_fn = partial(
            _train_partition, broadcast_vocab, architecture, parameters, rate
        )
        weighted_params = shard.mapInArrow(train_fn, vectors.BLOCK_SCHEMA)
        sums = vectors.reduce_blocks(weighted_params, len(parameters) + 1, np.float64)
        if sums[-1]:
            parameters = (sums[:-1] / sums[-1]).astype(np.float32)
    return LanguageModel(
        architecture, parameters, vocabulary, counts.select("word", "count")
    )


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the log10 probability of each input row's full text as ``score``.

    The output also has ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and
    ``base_score``, the smoothed unigram log10 probability. Common words are looked up in the
    broadcast vocabulary, so only rare words are shuffled, which keeps hot keys out of the join.

    Null or empty text is scored as a single end token, and long text is not truncated. Rows with
    null or duplicate ids are scored independently. Other columns are ignored, and empty input
    produces empty output.
    """
    spark = documents.sparkSession
    vocabulary = model.vocabulary
    prepare_workers(spark)
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)
    scored = saved(
        select_id_and_text(documents)
        .mapInArrow(
            partial(
                _score_partition, broadcast_vocab, model.architecture, model.parameters
            ),
            _SCORES_SCHEMA,
        )
        .withColumn("row", F.monotonically_increasing_id())
    )
    rare_word_stats = (
        scored.select("row", F.explode("rare_words").alias("word"))
        .join(model.counts, "word")
        .groupBy("row")
        .agg(
            row_count().alias("seen"),
            F.sum(F.log10(F.col("count") + SMOOTHING)).alias("logs"),
        )
    )
    n_unseen = F.col("n_rare") - F.coalesce("seen", F.lit(0))
    log_count_sum = (
        F.col("common_logs")
        + F.coalesce("logs", F.lit(0.0))
        + n_unseen * math.log10(SMOOTHING)
    )
    total_mass = vocabulary.tokens + SMOOTHING * (vocabulary.distinct_tokens + 1)
    return (
        scored.withColumn("n_rare", F.size("rare_words"))
        .join(rare_word_stats, "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            (F.col("n_tokens") - n_unseen).alias("n_known"),
            (log_count_sum - F.col("n_tokens") * math.log10(total_mass)).alias(
                "base_score"
            ),
            (log_count_sum + F.col("symbol_logs")).alias("score"),
        )
    )


def _build_vocabulary(counts: DataFrame, symbols: int, common_words: int) -> Vocabulary:
    """Build the vocabulary from word counts.

    The first half of the symbols are spelling classes; the rest go to the most frequent words.
    """
    spelling_counts = (
        counts.groupBy("symbol").agg(F.sum("count"), row_count()).collect()
    )
    most_frequent = counts.orderBy(F.desc("count"), "word").limit(
        max(common_words, symbols)
    )
    common = most_frequent.toArrow().to_pandas().set_index("word")
    token_counts, word_counts = np.zeros((2, symbols), np.int64)
    for symbol, token_count, word_count in spelling_counts:
        token_counts[symbol], word_counts[symbol] = token_count, word_count

    n_spellings = symbols // 2
    top_words = common[common["symbol"] != END_SYMBOL].head(symbols - n_spellings)
    dedicated_symbols = np.arange(
        n_spellings, n_spellings + len(top_words), dtype=np.int32
    )
    np.subtract.at(
        token_counts, top_words["symbol"].to_numpy(), top_words["count"].to_numpy()
    )
    np.subtract.at(word_counts, top_words["symbol"].to_numpy(), 1)
    token_counts[dedicated_symbols], word_counts[dedicated_symbols] = (
        top_words["count"],
        1,
    )
    common.loc[top_words.index, "symbol"] = dedicated_symbols

    n_outcomes = np.maximum(word_counts, 1)
    n_outcomes[END_SYMBOL + 1 : n_spellings] = (
        word_counts[END_SYMBOL + 1 : n_spellings] + 1
    )
    return Vocabulary(
        common,
        token_counts + SMOOTHING * n_outcomes,
        int(token_counts.sum()),
        int(word_counts.sum()),
    )


def _tokenize(
    texts: pa.Array, symbols: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokenize texts and return document offsets, token hashes and spelling symbols.

    A spelling symbol is a hash of a word's first two bytes and whether the word ends a sentence,
    a clause or neither.
    """
    words = Words.between_spaces(texts)
    punctuation_flags = np.zeros(256, np.uint64)
    punctuation_flags[list(b".!?")], punctuation_flags[list(b",;:")] = 1 << 16, 2 << 16
    first, second, last = words.content[
        [words.starts, words.starts + 1, words.stops - 1]
    ]
    spelling_hashes = mix64(
        punctuation_flags[last] | first.astype(np.uint64) << 8 | second
    )
    spelling_symbols = (
        END_SYMBOL + 1 + ((spelling_hashes >> 32) * (symbols // 2 - 1) >> 32)
    ).astype(np.int32)
    end_offsets = words.bounds[1:]
    return (
        words.bounds + np.arange(len(words.bounds)),
        np.insert(words.hashes.view(np.int64), end_offsets, _END_HASH),
        np.insert(spelling_symbols, end_offsets, END_SYMBOL),
    )


def _buffer_batches(
    sized_batches: Iterable[tuple[int, pa.RecordBatch]],
) -> Iterator[pa.Table]:
    """Buffer ``(size, batch)`` pairs into tables, flushing on reaching `_BUFFER_TOKENS`."""
    buffer, buffer_size = [], 0
    for batch_size, batch in sized_batches:
        buffer = [*buffer, batch]
        buffer_size = buffer_size + batch_size
        if buffer_size >= _BUFFER_TOKENS:
            yield pa.Table.from_batches(buffer)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _count_words(
    batches: Iterator[pa.RecordBatch], symbols: int
) -> Iterator[pa.RecordBatch]:
    def sum_by_word(
        hashes: np.ndarray, spelling_symbols: np.ndarray, counts=None
    ) -> pa.RecordBatch:
        codes, words = pd.factorize(hashes)
        word_symbols = np.empty(len(words), np.int32)
        word_symbols[codes] = spelling_symbols
        totals = np.bincount(codes, counts).astype(np.int64)
        return pa.record_batch({"word": words, "symbol": word_symbols, "count": totals})

    chunk_counts = (
        sum_by_word(*_tokenize(chunk["text"], symbols)[1:])
        for chunk in arrays.chunks(batches)
    )
    for table in _buffer_batches((len(counts), counts) for counts in chunk_counts):
        yield sum_by_word(*(column.to_numpy() for column in table.columns))


def _encode_documents(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.Table]:
    """Encode each document as symbols, summed common-word log counts and rare-word hashes."""
    common = vocabulary.common
    # get_indexer returns -1 for rare words, which selects the appended default value.
    log_counts = np.append(np.log10(common["count"].to_numpy() + SMOOTHING), 0.0)
    common_symbols = np.append(common["symbol"].to_numpy(), np.int32(END_SYMBOL))

    def encode(chunk: pa.RecordBatch) -> tuple[int, pa.RecordBatch]:
        offsets, hashes, spelling_symbols = _tokenize(
            chunk["text"], len(vocabulary.mass)
        )
        vocab_indices = common.index.get_indexer(hashes)
        rare_positions = np.flatnonzero(vocab_indices < 0)
        symbols = common_symbols[vocab_indices]
        symbols[rare_positions] = spelling_symbols[rare_positions]
        columns = {
            "doc_id": chunk["doc_id"].take(np.arange(len(chunk))),
            "n_tokens": np.diff(offsets),
            "common_logs": np.add.reduceat(log_counts[vocab_indices], offsets[:-1]),
            "rare_words": arrays.to_list_array(
                np.searchsorted(rare_positions, offsets), hashes[rare_positions]
            ),
            "symbols": arrays.to_list_array(offsets, symbols),
        }
        return len(symbols), pa.record_batch(columns)

    return _buffer_batches(map(encode, arrays.chunks(batches)))


def _train_partition(
    vocabulary: Broadcast,
    architecture: Architecture,
    parameters: np.ndarray,
    rate: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train on one partition and yield the token-weighted parameters, followed by the token count."""
    trainer = Trainer(Gru(architecture, parameters.copy()), rate)
    n_tokens = 0
    for table in _encode_documents(batches, vocabulary.value):
        _, symbols = arrays.from_list_array(table["symbols"])
        trainer.learn(symbols)
        n_tokens += len(symbols)
    yield vectors.to_blocks(
        np.append(trainer.network.vector.astype(np.float64), 1.0) * n_tokens
    )


def _score_partition(
    vocabulary: Broadcast,
    architecture: Architecture,
    parameters: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    network = Gru(architecture, parameters)
    log_mass = np.log(vocabulary.value.mass)
    for table in _encode_documents(batches, vocabulary.value):
        offsets, symbols = arrays.from_list_array(table["symbols"])
        log_scores = network.log_likelihoods(symbols, offsets)
        log_scores -= np.add.reduceat(log_mass[symbols], offsets[:-1])
        scored = table.drop_columns("symbols").append_column(
            "symbol_logs", [log_scores / math.log(10)]
        )
        yield from scored.to_batches()
