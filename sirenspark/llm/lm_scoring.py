"""Score texts by context mixing: total log probability and bits per byte.

Words are coded in bits, and the bits are predicted one by one. Several
predictors look up how often a bit followed their context, each in a table
addressed by the context's hash; their estimates are mixed in the logistic
domain by weights that a gate selects. A known word is coded by a few bits of its
hash, predicted from no context, the word before it and the two words before it;
words that share these bits are told apart by their frequency. A new word is
spelled in characters, predicted from those before them.

Spark counts the tables over all training texts and words, and every task learns
weights online over its share before they are averaged. While a document is
read, known words, new words and words repeated from the document itself get
shares of the probability that adapt to it.

Each document needs the statistics of its own words only. Texts are therefore
kept in blocks, and a block receives the figures of the words it contains, so
no task holds the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenspark import session as ss
from sirenspark.llm import textblocks as tb

#: Slots of each predictor's table.
TABLE_BITS = 20
#: Bits that code a known word, in groups of four that lie together in a table.
CODE_BITS = 12
#: Slots of the tables for contexts of one and of two words.
WORD_TABLE_BITS = 20
#: Characters each predictor sees; the last sees the whole word so far.
CONTEXTS = (1, 2, 3, 4, None)
#: Text bytes in a block of documents.
GROUP_BYTES = 26 << 20
#: Share of the document's own words so far, before any word is read.
REPEAT_SHARE = 0.02
#: Words after which a document's own shares weigh as much as the first ones.
PATIENCE = 200.0

_GATES = 8 * 8
_END = 0x20
_CODES = 1 << CODE_BITS
#: Groups of 16 slots without context, one for each way the groups of bits before can be.
_PLAIN = sum(16 ** j for j in range(CODE_BITS // 4))
_WORD_GROUPS = _PLAIN + (2 << WORD_TABLE_BITS - 4)
_WORD_GATES = 4 * CODE_BITS


def _word_column(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The given byte ranges as a binary column."""
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data[at]))])


def _tokens(block: tb.Block) -> tuple[np.ndarray, tb.Words, np.ndarray, np.ndarray]:
    """Hash of every token of a block in order: each text's words, then 0 for its end.

    Returns the lower-cased bytes, the words, the hashes and each text's first token.
    """
    data = tb.LOWER[block.data]
    found = tb.words(block)
    hashes = tb.word_hashes(data, found) | np.uint64(1)
    firsts = found.rows + np.arange(len(found.rows))
    tokens = np.zeros(len(hashes) + block.n_rows, dtype=np.uint64)
    is_word = np.ones(len(tokens), dtype=bool)
    is_word[firsts[1:] - 1] = False
    tokens[is_word] = hashes
    return data, found, tokens.view(np.int64), firsts


def _packed(rows: pa.RecordBatch) -> bytes:
    """Rows as compressed Arrow data, which takes a third of the space in files and shuffles."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(rows)
    return sink.getvalue().to_pybytes()


def _unpacked(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[pa.RecordBatch, tb.Block]]:
    """The (id, held_out, text) rows of packed pieces, each with its text block."""
    for piece in column:
        for rows in pa.ipc.open_stream(piece.as_buffer()):
            for block in tb.blocks(rows.column(2)):
                yield rows.slice(block.first, block.n_rows), block


@tb.frees_memory
def _group_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack the rows (id, held_out, text) piece by piece, and put pieces into blocks of bounded size with ids of their own."""
    group, size = 0, GROUP_BYTES
    for batch in batches:
        for block in tb.blocks(batch.column(2)):
            if size >= GROUP_BYTES:
                group, size = uuid4().int >> 65, 0
            size += len(block.data)
            yield pa.RecordBatch.from_pydict({"block": [group], "texts": [_packed(batch.slice(block.first, block.n_rows))]})


@tb.frees_memory
def _block_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each run of pieces of one block, with their training counts."""
    for batch in batches:
        groups = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(groups)]
        for first, end in zip(cuts[:-1], cuts[1:], strict=True):
            parts = []
            for rows, block in _unpacked(batch.column(1).slice(first, end - first)):
                data, found, tokens, firsts = _tokens(block)
                own, index, place = np.unique(tokens, return_index=True, return_inverse=True)
                held = rows.column(1).to_numpy(zero_copy_only=False).astype(bool)
                word = index - np.searchsorted(firsts, index, side="right") + 1
                real = own != 0
                starts, ends = np.zeros(len(own), np.int64), np.zeros(len(own), np.int64)
                starts[real], ends[real] = found.starts[word[real]], found.ends[word[real]]
                counts = np.bincount(place, np.repeat(~held, np.diff(firsts))).astype(np.int64)
                parts.append(pa.table({"hash": own, "word": _word_column(data, starts, ends), "n": counts}))
            if parts:
                table = pa.concat_tables(parts).group_by(["hash", "word"]).aggregate([("n", "sum")])
                table = pa.table({"block": np.full(table.num_rows, groups[first]), "hash": table["hash"], "word": table["word"], "n": table["n_sum"]})
                yield from table.to_batches(max_chunksize=200_000)


class Bits:
    """The bits of a column of words, each word followed by a space, and the table slots they look up."""

    def __init__(self, words: pa.Array):
        words = words.combine_chunks() if isinstance(words, pa.ChunkedArray) else words
        _, offsets, data = words.buffers()
        at = np.frombuffer(offsets, np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
        raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None and data.size else np.zeros(0, np.uint8)
        at = at - at[0]
        self.firsts = at[:-1] + np.arange(len(words))
        n = at[-1] + len(words)
        sizes = np.diff(at) + 1
        byte = np.full(n, _END, np.uint8)
        ends = self.firsts + sizes - 1
        inner = np.ones(n, bool)
        inner[ends] = False
        byte[inner] = raw
        self.word = np.repeat(np.arange(len(words)), sizes)
        position = np.arange(n) - self.firsts[self.word]
        wide = byte.astype(np.uint64) + np.uint64(1)
        up, down = tb._power_tables(n + 1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(wide * up[:n])])
        here = np.arange(n)
        self.seen = []
        for reach in CONTEXTS:
            first = here - (position if reach is None else np.minimum(position, reach))
            self.seen.append(tb.mix64((sums[here] - sums[first]) * down[first] + np.uint64(0 if reach is None else reach)))
        self.byte, self.gate = byte.astype(np.int64), np.minimum(position, 7) * 8

    def planes(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each of the eight bits: slots by predictor, the bits, and their gates."""
        shift = np.uint64(64 - TABLE_BITS)
        for i in range(8):
            node = ((1 << i) | (self.byte >> (8 - i))).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            slots = np.stack([((seen ^ node) * np.uint64(0xD6E8FEB86659FD93)) >> shift for seen in self.seen]).astype(np.int64)
            yield slots, (self.byte >> (7 - i)) & 1, self.gate + i


def _chunks(words: pa.Array, size: int = 50_000) -> Iterator[tuple[int, pa.Array]]:
    for first in range(0, len(words), size):
        yield first, words.slice(first, size)


_PART = 1 << 16


@tb.frees_memory
def _count_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((len(CONTEXTS), 2 << TABLE_BITS), dtype=np.float32)
    for batch in batches:
        counts = batch.column(1).to_numpy().astype(np.float64)
        for first, words in _chunks(batch.column(0)):
            bits = Bits(words)
            weight = np.log2(1 + counts[first:first + len(words)])[bits.word]
            for slots, bit, _ in bits.planes():
                for k, own in enumerate(slots):
                    np.add.at(total[k], own * 2 + bit, weight.astype(np.float32))
    flat = total.reshape(-1, _PART)
    used = np.flatnonzero(flat.any(axis=1))
    for i in used.tolist():
        yield pa.RecordBatch.from_pydict({"part": [i], "counts": [flat[i].tobytes()]})


def _sum_parts(table: pa.Table) -> pa.Table:
    total = np.zeros(_PART, np.float32)
    for x in table["counts"]:
        total += np.frombuffer(x.as_buffer(), np.float32)
    return pa.table({"part": table["part"][:1], "counts": pa.array([total.tobytes()])})


def _inputs(tables: np.ndarray, slots: np.ndarray, bit: np.ndarray | None = None, own: np.ndarray | None = None) -> np.ndarray:
    """Logits of the predictors. With ``own``, without what the word itself added."""
    pair = tables[np.arange(len(slots))[:, None], slots]
    if own is not None:
        pair = pair.copy()
        k, n = np.indices(slots.shape)
        pair[k, n, bit[None, :]] -= own
        np.maximum(pair, 0, out=pair)
    return np.log(pair[..., 1] + 0.05) - np.log(pair[..., 0] + 0.05)


def _learn(tables, rate: float = 0.15):
    @tb.frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.full((len(CONTEXTS), _GATES), 1.0 / len(CONTEXTS))
        learnt = 0
        for batch in batches:
            counts = batch.column(1).to_numpy().astype(np.float64)
            for first, words in _chunks(batch.column(0), 1_000):
                bits = Bits(words)
                own = np.log2(1 + counts[first:first + len(words)]).astype(np.float32)[bits.word]
                for slots, bit, gate in bits.planes():
                    x = _inputs(tables.value, slots, bit, own)
                    error = bit - 1 / (1 + np.exp(-np.clip((weights[:, gate] * x).sum(axis=0), -30, 30)))
                    n = np.maximum(1, np.bincount(gate, minlength=_GATES))
                    for k in range(len(CONTEXTS)):
                        weights[k] += rate * np.bincount(gate, error * x[k], minlength=_GATES) / n
                learnt += len(words)
        if learnt:
            yield pa.RecordBatch.from_pydict({"n": [learnt], "weights": [weights.reshape(-1).tolist()]})
    return run


class WordBits:
    """The bits that code the tokens of a block, four at a time, and the groups of slots that predict them.

    Groups without context come first, then those after one and after two words."""

    def __init__(self, tokens: np.ndarray, firsts: np.ndarray, chosen: np.ndarray | slice = slice(None)):
        own = tokens.view(np.uint64)
        before = np.concatenate([np.zeros(1, np.uint64), own[:-1]])
        before[firsts[:-1]] = 1
        earlier = np.concatenate([np.zeros(1, np.uint64), before[:-1]])
        earlier[firsts[:-1]] = 1
        self.code = (own[chosen] >> np.uint64(64 - CODE_BITS)).astype(np.int64)
        one = tb.mix64(before[chosen] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1))
        self.contexts = one, tb.mix64(one + earlier[chosen] * np.uint64(0xD6E8FEB86659FD93))

    def fours(self) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
        """For every four bits of the code: the group of each predictor, and the value of the bits."""
        for j in range(CODE_BITS // 4):
            prefix = self.code >> CODE_BITS - 4 * j
            step = (prefix.astype(np.uint64) + np.uint64(j << CODE_BITS)) * np.uint64(0xBF58476D1CE4E5B9)
            hashed = [((c ^ step) * np.uint64(0x94D049BB133111EB) >> np.uint64(68 - WORD_TABLE_BITS)).astype(np.int64) for c in self.contexts]
            plain = prefix + sum(16 ** i for i in range(j))
            yield [plain, *[g + (_PLAIN + (k << WORD_TABLE_BITS - 4)) for k, g in enumerate(hashed)]], self.code >> CODE_BITS - 4 * (j + 1) & 15


def _logit(ones: np.ndarray, zeros: np.ndarray) -> np.ndarray:
    return np.log((ones.astype(np.float32) + np.float32(0.1)) / (zeros.astype(np.float32) + np.float32(0.1)))


def bit_logits(counts: np.ndarray) -> np.ndarray:
    """From how often each value of four bits occurred (last axis), the logit of every bit after those before it.

    Bit i after the bits p has place 2**i + p; a logit is 0 where nothing was counted."""
    out = np.zeros(counts.shape, np.float32)
    for i in range(4):
        both = counts.reshape(*counts.shape[:-1], 1 << i, 2, 8 >> i).sum(axis=-1)
        out[..., 1 << i:2 << i] = _logit(both[..., 1], both[..., 0])
    return out


def _word_gates(i: int, x: list[np.ndarray]) -> np.ndarray:
    """The gate of bit i: which of the contexts were met before."""
    return 4 * i + 2 * (x[1] != 0) + (x[2] != 0)


def first_word_weights() -> np.ndarray:
    """Weights by predictor and gate before any text is read: the longest context met counts most."""
    return np.tile(np.array([[1.0, 0.4, 0.5, 0.2], [0.0, 0.0, 0.6, 0.3], [0.0, 0.6, 0.0, 0.6]]), CODE_BITS)


def _teach(weights: np.ndarray, counts: np.ndarray, bits: WordBits, rate: float = 0.02, size: int = 1 << 14) -> None:
    """Move the weights towards what would have predicted the tokens better from the counts so far.

    Every ``size`` tokens move them once for each bit."""
    logits = bit_logits(counts).reshape(-1)
    for j, (groups, values) in enumerate(bits.fours()):
        for first in range(0, len(values), size):
            own = slice(first, first + size)
            value, base = values[own], [g[own] * 16 for g in groups]
            for i in range(4):
                place, bit = 1 << i | value >> 4 - i, value >> 3 - i & 1
                x = [logits.take(b + place) for b in base]
                gate = _word_gates(4 * j + i, x)
                z = sum(w.take(gate) * a for w, a in zip(weights, x, strict=True))
                error = bit - 1 / (1 + np.exp(-np.clip(z, -12, 12)))
                n = np.maximum(1, np.bincount(gate, minlength=_WORD_GATES))
                for w, a in zip(weights, x, strict=True):
                    w += rate * np.bincount(gate, error * a, minlength=_WORD_GATES) / n


_WORD_PART = 1 << 12


@tb.frees_memory
def _learn_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the bits of all training texts, and learn the weights from every token by what was counted before its block."""
    counts, weights, learnt = np.zeros((_WORD_GROUPS, 16), np.int64), first_word_weights(), 0
    flat, codec = counts.reshape(-1), pa.Codec("zstd")

    def count(tokens: np.ndarray, firsts: np.ndarray, chosen: np.ndarray) -> None:
        for groups, value in WordBits(tokens, firsts, chosen).fours():
            for own in groups:
                np.add.at(flat, own * 16 + value, 1)

    for batch in batches:
        for rows, block in _unpacked(batch.column(0)):
            _, _, tokens, firsts = _tokens(block)
            at = np.flatnonzero(np.repeat(~rows.column(1).to_numpy(zero_copy_only=False).astype(bool), np.diff(firsts)))
            if not learnt:  # nothing was counted before, so each half teaches from the counts of the other
                half = len(at) // 2
                count(tokens, firsts, at[half:])
                _teach(weights, counts, WordBits(tokens, firsts, at[:half]))
                flat[:] = 0
                count(tokens, firsts, at[:half])
                learnt, at = half, at[half:]
            _teach(weights, counts, WordBits(tokens, firsts, at))
            count(tokens, firsts, at)
            learnt += len(at)
    if learnt:
        yield pa.RecordBatch.from_pydict({"part": [-1], "counts": [(np.append(weights.reshape(-1), 1.0) * learnt).tobytes()]})
    for i in range(0, _WORD_GROUPS, _WORD_PART):
        if counts[i:i + _WORD_PART].any():
            yield pa.RecordBatch.from_pydict({"part": [i // _WORD_PART], "counts": [codec.compress(counts[i:i + _WORD_PART].tobytes(), asbytes=True)]})


def _sum_word_parts(table: pa.Table) -> pa.Table:
    """Sums of weights (part -1), or the logits of a part of the slots from the sums of their counts."""
    part = table["part"][0].as_py()
    if part < 0:
        total = sum(np.frombuffer(x.as_buffer(), np.float64) for x in table["counts"])
    else:
        size = 128 * (min(_WORD_GROUPS, (part + 1) * _WORD_PART) - part * _WORD_PART)
        total = bit_logits(sum(np.frombuffer(pa.Codec("zstd").decompress(x.as_buffer(), size), np.int64) for x in table["counts"]).reshape(-1, 16))
    return pa.table({"part": table["part"][:1], "values": pa.array([total.tobytes()])})


def word_model(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Logits of every slot and the mixing weights, from the training texts of packed blocks."""
    parts = (texts.select("texts").mapInArrow(_learn_words, "part bigint, counts binary")
             .groupBy("part").applyInArrow(_sum_word_parts, "part bigint, values binary"))
    logits, weights = np.zeros((_WORD_GROUPS, 16), np.float32), first_word_weights()
    for r in parts.collect():  # at most the fixed table size
        if r["part"] < 0:
            *total, n = np.frombuffer(r["values"], np.float64)
            weights = np.array(total).reshape(weights.shape) / n
        else:
            own = np.frombuffer(r["values"], np.float32).reshape(-1, 16)
            logits[r["part"] * _WORD_PART:][:len(own)] = own
    return logits.reshape(-1), weights.astype(np.float32)


def code_log_probability(model: tuple[np.ndarray, np.ndarray], tokens: np.ndarray, firsts: np.ndarray, size: int = 1 << 14) -> tuple[np.ndarray, np.ndarray]:
    """The code of each token, and its natural log probability after the tokens before it. Works on ``size`` tokens at a time."""
    logits, weights = model
    bits, inverse = WordBits(tokens, firsts), np.ones(len(tokens))
    for j, (groups, values) in enumerate(bits.fours()):
        for first in range(0, len(tokens), size):
            own = slice(first, first + size)
            value, base = values[own], [g[own] * 16 for g in groups]
            for i in range(4):
                place, bit = 1 << i | value >> 4 - i, value >> 3 - i & 1
                x = [logits.take(b + place) for b in base]
                gate = _word_gates(4 * j + i, x)
                z = sum(w.take(gate) * a for w, a in zip(weights, x, strict=True))
                np.clip(z, -12, 12, out=z)
                inverse[own] *= 1 + np.exp(np.where(bit == 1, -z, z))
    return bits.code, -np.log(inverse)


def _mix(tables, weights):
    @tb.frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logp = np.zeros(batch.num_rows)
            for first, words in _chunks(batch.column(1)):
                bits = Bits(words)
                total = np.zeros(len(bits.byte))
                for slots, bit, gate in bits.planes():
                    z = np.clip((weights.value[:, gate] * _inputs(tables.value, slots)).sum(axis=0), -30, 30)
                    total -= np.log1p(np.exp(np.where(bit == 1, -z, z)))
                logp[first:first + len(words)] = np.add.reduceat(total, bits.firsts)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(logp)], names=["hash", "c", "logp"])
    return run


def first_shares(n_tokens: int, n_once: int) -> np.ndarray:
    """Shares of known words, new words and words of the document so far at the start of a text.

    That of new words is the chance of a word not met in training, which is
    about that of words met once.
    """
    new = min(0.9, (n_once + 1) / (n_tokens + 2))
    return np.array([(1 - REPEAT_SHARE) * (1 - new), (1 - REPEAT_SHARE) * new, REPEAT_SHARE])


def mixed_log_probability(logp: np.ndarray, firsts: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Natural log probability of each token from those of the sources (rows), whose shares adapt within each text.

    A source's share grows with the part of the probability that it gave to the
    tokens before. All sums are taken relative to the likeliest source, so no
    probability is too small.
    """
    row = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    read = np.arange(logp.shape[1]) - firsts[row]
    best = logp.max(axis=0)
    p = np.exp(logp - best)
    part = start[:, None] * p
    part /= part.sum(axis=0)
    sums = np.concatenate([np.zeros((len(start), 1)), np.cumsum(part, axis=1)], axis=1)
    share = (PATIENCE * start[:, None] + sums[:, :-1] - sums[:, firsts[row]]) / (PATIENCE + read)
    return best + np.log((share * p).sum(axis=0))


def _score(n_tokens: int, n_words: int, n_once: int, model, code_counts: np.ndarray):
    """Score the texts of one block from the figures of its words."""
    start = first_shares(n_tokens, n_once)

    def run(texts: pa.Table, words: pa.Table) -> pa.Table:
        hashes = words["hash"].to_numpy()
        order = np.argsort(hashes)
        hashes, count = hashes[order], words["c"].to_numpy()[order].astype(np.float64)
        spelled = words["logp"].to_numpy()[order]
        parts = []
        for rows, block in _unpacked(texts["texts"]):
            _, _, tokens, firsts = _tokens(block)
            at = np.searchsorted(hashes, tokens)
            c, sizes = count[at], np.diff(firsts)
            row = np.repeat(np.arange(block.n_rows), sizes)
            read = np.arange(len(tokens)) - firsts[row]
            key = row * np.int64(len(hashes)) + at
            by = np.argsort(key, kind="stable")
            new = np.concatenate([[True], key[by][1:] != key[by][:-1]])
            before = np.empty(len(tokens))
            before[by] = np.arange(len(by)) - np.maximum.accumulate(np.where(new, np.arange(len(by)), 0))
            code, coded = code_log_probability(model.value, tokens, firsts)
            with np.errstate(divide="ignore"):
                logp = np.stack([coded + np.log(c / np.maximum(1, code_counts[code])), np.where(c > 0, -np.inf, spelled[at]),
                                 np.log(before / np.maximum(1, read))])
            best = mixed_log_probability(logp, firsts, start) / np.log(10)
            base = np.log10((c + 1) / (n_tokens + n_words + 1))
            parts.append(pa.table({
                "id": rows.column(0), "held_out": rows.column(1),
                "n_tokens": sizes.astype(np.int64), "n_known": np.add.reduceat((c > 0).astype(np.int64), firsts[:-1]),
                "base_score": np.add.reduceat(base, firsts[:-1]), "score": np.add.reduceat(best, firsts[:-1]),
                "n_bytes": np.diff(block.offsets).astype(np.int64)}))
        pa.default_memory_pool().release_unused()
        return pa.concat_tables(parts)
    return run


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text with a model of the texts that are not held out.

    Tokens are runs without ASCII white space, A-Z lower-cased, then one end
    per text. Returns per input row id_col, held_out, n_tokens, n_known (tokens
    that occur in training), train_tokens, base_score (log10 probability under
    add-one word frequencies), score (log10 probability under this model) and
    bits_per_byte of the text. A null text is empty: one end token.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    texts = ss.materialize(rows.mapInArrow(_group_texts, "block bigint, texts binary"), "text-blocks")
    found = ss.materialize(texts.mapInArrow(_block_words, "block bigint, hash bigint, word binary, n bigint"), "block-words")
    vocabulary = ss.materialize(found.groupBy("hash", "word").agg(F.sum("n").alias("c")), "vocabulary")
    size = vocabulary.where("c > 0").agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*"), F.count_if(F.col("c") == 1)).first()

    known = vocabulary.where("c > 0").select("word", "c")
    # Every task returns whole tables, so there are no more tasks than cores.
    parts = (known.coalesce(spark.sparkContext.defaultParallelism).mapInArrow(_count_bits, "part bigint, counts binary")
             .groupBy("part").applyInArrow(_sum_parts, "part bigint, counts binary")).collect()  # at most the fixed table size
    tables = np.zeros((len(CONTEXTS) * (2 << TABLE_BITS) // _PART, _PART), np.float32)
    for r in parts:
        tables[r["part"]] = np.frombuffer(r["counts"], np.float32)
    shared = spark.sparkContext.broadcast(tables.reshape(len(CONTEXTS), 1 << TABLE_BITS, 2))
    # New words resemble those met once.
    learnt = known.where("c = 1").mapInArrow(_learn(shared), "n bigint, weights array<double>")
    mean = (learnt.select("n", F.posexplode("weights")).groupBy("pos")
            .agg((F.sum(F.col("n") * F.col("col")) / F.sum("n")).alias("w")).collect())
    weights = np.full(len(CONTEXTS) * _GATES, 1.0 / len(CONTEXTS))
    for r in mean:
        weights[r["pos"]] = r["w"]
    weights = spark.sparkContext.broadcast(weights.reshape(len(CONTEXTS), _GATES))
    spelled = vocabulary.where("c = 0").select("hash", "word", "c").mapInArrow(_mix(shared, weights), "hash bigint, c bigint, logp double")
    figures = ss.materialize(spelled.union(vocabulary.where("c > 0").select("hash", "c", F.lit(0.0).alias("logp"))), "figures")
    shared.destroy()  # its figures are written, and the next tables need the memory
    code_counts = np.zeros(_CODES)
    for r in vocabulary.groupBy(F.shiftrightunsigned("hash", 64 - CODE_BITS).alias("code")).agg(F.sum("c").alias("c")).collect():
        code_counts[r["code"]] = r["c"]
    model = spark.sparkContext.broadcast(word_model(texts))

    needed = found.select("block", "hash").join(figures, "hash")
    scored = texts.groupBy("block").cogroup(needed.groupBy("block")).applyInArrow(
        _score(*size, model, code_counts), f"id {id_type}, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double, n_bytes bigint")
    return scored.select(F.col("id").alias(id_col), "held_out", "n_tokens", "n_known", F.lit(size[0]).cast("bigint").alias("train_tokens"),
                         "base_score", "score", (-F.col("score") * float(np.log2(10)) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"))


def document_scores(spark, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
