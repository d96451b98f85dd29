"""Restore text obfuscated by leetspeak ("1d10t"), letter spacing ("i d i o t") or repetition ("idiiiot").

Obfuscation is modelled as a noisy channel. Each input character has a few *arcs*: candidate output
symbols or a deletion (epsilon), each with a channel cost. The Viterbi algorithm finds the path through
this lattice that minimizes the channel cost plus the cost under a character language model of the corpus.

The model's context is three symbols and resets at word boundaries, so all paths merge after three
unambiguous characters or an unambiguous word boundary. This splits the lattice into independent *spans*,
which are decoded in vectorized batches; the text between them has one path and needs no decoding. Rare long
spans are decoded individually by the same rules, using a two-byte backpointer per path and character.
"""

import unicodedata
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.llm.arrays import is_run_start, shifted, expand_counts
from latewatch.llm.tasks import iter_text_blocks, apply_kernel
from latewatch.llm.text import TextBlock, map_characters

# Maps each leetspeak digit or symbol to the letters it can represent.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "€": "e",
}

# Separators inserted between the letters of a word, including the soft hyphen and zero-width characters.
INFIXES = ".-_*~'·\u00ad\u200b\u200c\u200d"

# Channel costs, in nats. Keeping a character unchanged is free, unless it is a leetspeak
# character followed by a letter, or the third in a run of identical letters.
LEET_COST = 2.0
LEET_AT_WORD_END_COST = 5.0
LITERAL_INSIDE_WORD_COST = 3.0
DROP_DOUBLED_COST = 6.0
DROP_FROM_RUN_COST = 0.5
KEEP_TRIPLED_COST = 3.0
KEEP_SPACING_COST = 1.0
DROP_INFIX_COST = 5.0

# The model's alphabet: these symbols, plus a-z as 1-26. The cost table is indexed by four packed 5-bit symbols.
BOUNDARY = 0
DIGIT = 27
_OTHER_LETTERS = (28, 29, 30, 31)
_BITS, _CONTEXT = 5, 3
N_SYMBOLS = 2**_BITS
N_GRAMS = 2 ** (_BITS * (_CONTEXT + 1))
EPSILON_CODE = -1

_LETTER, _LEET, _INFIX, _SPACE = 1, 2, 4, 8

_LONG_STRETCH = 200
_CHARACTERS_AT_ONCE = 2**15
_MAX_ARCS = 4

# Costs are quantized to this unit so that sums are exact and ties don't depend on summation order.
_COST_UNIT = 2**-16


def _char_to_symbol(character: str) -> int:
    base = unicodedata.normalize("NFKD", character)[0].lower()
    if character.isalpha():
        return (
            ord(base) - ord("a") + 1
            if "a" <= base <= "z"
            else _OTHER_LETTERS[ord(base) % len(_OTHER_LETTERS)]
        )
    return DIGIT if character.isdigit() else BOUNDARY


def _kind(character: str) -> int:
    flags = {
        _LETTER: character.isalpha(),
        _LEET: character in LEET_SUBSTITUTIONS,
        _INFIX: character in INFIXES,
    }
    return (
        sum(flag for flag, is_set in flags.items() if is_set)
        + (character == " ") * _SPACE
    )


def _ngram_indices(symbols: np.ndarray) -> np.ndarray:
    """Pack each symbol and up to three preceding symbols of the same word into a cost table index."""
    ngrams, in_word = symbols.astype(np.int32), True
    for lag in range(1, _CONTEXT + 1):
        previous = shifted(symbols, lag) * in_word
        ngrams |= previous.astype(np.int32) << (_BITS * lag)
        in_word = previous != BOUNDARY
    return ngrams


def count_ngrams(texts: Sequence[str], counts: np.ndarray) -> None:
    """Add the character 4-gram counts of `texts` to `counts` in place."""
    np.add.at(
        counts,
        _ngram_indices(map_characters(TextBlock.of(texts).codes, _char_to_symbol)),
        1,
    )


def compute_ngram_costs(counts: np.ndarray) -> np.ndarray:
    """Return negative log probabilities with Witten-Bell smoothing. Consecutive boundaries have zero cost.

    Counts are damped by a square root so that frequent words don't dominate rare ones such as insults.
    """
    damped = np.sqrt(counts, dtype=np.float32)
    damped[BOUNDARY] = 0
    probs = np.full((1, N_SYMBOLS), 1 / N_SYMBOLS, np.float32)
    for context_len in range(_CONTEXT + 1):
        observed = damped.reshape(-1, N_SYMBOLS**context_len, N_SYMBOLS).sum(axis=0)
        n_distinct = np.maximum((observed > 0).sum(axis=1, keepdims=True), 1).astype(
            np.float32
        )
        backoff_probs = np.tile(probs, (len(observed) // len(probs), 1))
        probs = (observed + n_distinct * backoff_probs) / (
            observed.sum(axis=1, keepdims=True) + n_distinct
        )
    costs = np.round(-np.log(probs.ravel()) / _COST_UNIT) * _COST_UNIT
    costs[BOUNDARY] = 0
    return costs


@dataclass(frozen=True)
class Lattice:
    """Arcs of the ambiguous characters, sorted by position (`places`). `codes` holds each arc's output."""

    places: np.ndarray
    codes: np.ndarray
    costs: np.ndarray


def truncate_long_runs(block: TextBlock) -> TextBlock:
    """Truncate runs of a letter or leetspeak symbol to three, since longer runs decode the same. Digits are kept."""
    is_repeat = block.codes == shifted(block.codes, 1, EPSILON_CODE)
    excess = np.flatnonzero(is_repeat & shifted(is_repeat, 1) & shifted(is_repeat, 2))
    is_droppable = map_characters(
        block.codes[excess],
        lambda char: char.isalpha()
        or char in LEET_SUBSTITUTIONS
        and not char.isdigit(),
    )
    return _delete_positions(block, excess[is_droppable > 0])


def _is_letter_spacing(flags: np.ndarray) -> np.ndarray:
    """Return a mask of the separators within sequences of three or more isolated letters."""
    in_word = flags & (_LETTER | _LEET) > 0
    is_isolated = in_word & ~shifted(in_word, 1) & ~shifted(in_word, -1)
    is_separator = (
        (flags & (_INFIX | _SPACE) > 0)
        & shifted(is_isolated, 1)
        & shifted(is_isolated, -1)
    )
    return is_separator & (shifted(is_separator, 2) | shifted(is_separator, -2))


def collapse_wide_spacing(block: TextBlock) -> TextBlock:
    """Collapse gaps in letter-spaced words to one character, except a wider gap between two of equal width."""
    flags = map_characters(block.codes, _kind)
    is_gap = flags & (_INFIX | _SPACE) > 0
    excess = np.flatnonzero(is_gap & shifted(is_gap, 1))
    gaps = excess - np.arange(1, len(excess) + 1)
    is_spacing = _is_letter_spacing(np.delete(flags, excess))
    excess, gaps = excess[is_spacing[gaps]], gaps[is_spacing[gaps]]

    def get_gap_widths(positions: np.ndarray) -> np.ndarray:
        n_excess = np.searchsorted(gaps, positions, "right") - np.searchsorted(
            gaps, positions
        )
        return (n_excess + 1) * is_spacing.take(positions, mode="clip")

    prev_width = get_gap_widths(gaps - 2)
    width = get_gap_widths(gaps)
    next_width = get_gap_widths(gaps + 2)
    return (
        _delete_positions(
            block, excess[(prev_width != next_width) | (width <= prev_width)]
        )
        if len(gaps)
        else block
    )


def _delete_positions(block: TextBlock, positions: np.ndarray) -> TextBlock:
    return TextBlock(
        np.delete(block.codes, positions),
        block.bounds - np.searchsorted(positions, block.bounds),
    )


def _find_run_adjacency(
    mask: np.ndarray, anchors: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the positions set in `mask`, and whether an anchor directly precedes and follows each one's run."""
    indices = np.flatnonzero(mask)
    is_start = is_run_start(indices - np.arange(len(indices)))
    run_ids = np.cumsum(is_start) - 1
    return (
        indices,
        anchors[indices[is_start] - 1][run_ids],
        anchors[indices[shifted(is_start, -1, True)] + 1][run_ids],
    )


def build_lattice(codes: np.ndarray) -> Lattice:
    """Build the arcs for every ambiguous character. `codes` must be lowercase and end with a line feed."""
    flags = map_characters(codes, _kind)
    is_letter = flags & _LETTER > 0
    is_leet = flags & _LEET > 0
    is_spacing = _is_letter_spacing(flags)
    is_infix = (
        (flags & _INFIX > 0)
        & shifted(is_letter, 1)
        & shifted(is_letter, -1)
        & ~is_spacing
    )

    leet_idx, has_before, has_after = _find_run_adjacency(
        is_leet, is_letter | is_spacing
    )
    leet_idx, has_after = (
        leet_idx[has_before | has_after],
        has_after[has_before | has_after],
    )
    may_be_letter = is_letter.copy()
    may_be_letter[leet_idx] = True
    is_repeat = may_be_letter & (codes == shifted(codes, 1, EPSILON_CODE))
    repeat_idx = np.flatnonzero(is_repeat)
    is_third = is_repeat[repeat_idx - 1]

    identity_costs = np.zeros(len(codes), np.float32)
    identity_costs[repeat_idx[is_third & is_letter[repeat_idx]]] = KEEP_TRIPLED_COST
    identity_costs[leet_idx[has_after]] = LITERAL_INSIDE_WORD_COST
    identity_costs[is_spacing] = KEEP_SPACING_COST
    is_ambiguous = is_repeat | is_spacing | is_infix
    is_ambiguous[leet_idx] = True
    arcs = [
        (
            np.flatnonzero(is_ambiguous),
            codes[is_ambiguous],
            identity_costs[is_ambiguous],
        ),
        (
            repeat_idx,
            EPSILON_CODE,
            np.where(
                is_third | is_repeat[repeat_idx + 1],
                DROP_FROM_RUN_COST,
                DROP_DOUBLED_COST,
            ),
        ),
        (np.flatnonzero(is_spacing), EPSILON_CODE, 0.0),
        (np.flatnonzero(is_infix), EPSILON_CODE, DROP_INFIX_COST),
    ]
    for leet_char, letters in LEET_SUBSTITUTIONS.items():
        is_match = codes[leet_idx] == ord(leet_char)
        costs = np.where(
            has_after[is_match] | leet_char.isdigit(), LEET_COST, LEET_AT_WORD_END_COST
        )
        arcs += [(leet_idx[is_match], ord(letter), costs) for letter in letters]
    columns = zip(
        zip(*(np.broadcast_arrays(*arc) for arc in arcs)),
        (np.int32, np.int32, np.float32),
    )
    positions, outputs, costs = (
        np.concatenate(column, dtype=dtype) for column, dtype in columns
    )
    order = np.argsort(positions, kind="stable")
    return Lattice(positions[order], outputs[order], costs[order])


def _find_ambiguous_spans(
    ambiguous_positions: np.ndarray, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each span's start, where paths diverge, and its exclusive end, where they have all merged."""
    is_ambiguous = np.zeros(len(symbols), bool)
    is_ambiguous[ambiguous_positions] = True
    in_span = is_ambiguous
    keeps_context = is_ambiguous | (symbols != BOUNDARY)
    for _ in range(_CONTEXT):
        in_span = in_span | shifted(in_span & keeps_context, 1)
    continues = in_span & keeps_context & shifted(in_span, -1)
    return (
        np.flatnonzero(in_span & ~shifted(continues, 1)),
        np.flatnonzero(in_span & ~continues) + 1,
    )


def _argmin_per_state(states: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of the first minimum-cost path into each distinct state."""
    order = np.argsort(states, kind="stable")
    is_start = is_run_start(states[order])
    costs = costs[order]
    min_idx = order[
        costs
        == np.minimum.reduceat(costs, np.flatnonzero(is_start))[np.cumsum(is_start) - 1]
    ]
    return min_idx[is_run_start(states[min_idx])]


class _ViterbiDecoder:
    """Viterbi decoder for the ambiguous spans of one lattice. Writes the minimum-cost paths to `decoded`."""

    def __init__(
        self, codes: np.ndarray, lattice: Lattice, model_costs: np.ndarray
    ) -> None:
        self.decoded = codes.copy()
        self.symbols = map_characters(codes, _char_to_symbol)
        self._lattice, self._model_costs, self._contexts = (
            lattice,
            model_costs,
            _ngram_indices(self.symbols) >> _BITS,
        )
        self._n_arcs = np.bincount(lattice.places, minlength=len(codes)).astype(np.int8)
        self._first_arc = np.cumsum(self._n_arcs) - self._n_arcs
        self._arc_symbols = map_characters(
            np.maximum(lattice.codes, 0), _char_to_symbol
        )

    def _arcs(
        self, place: np.ndarray, arc_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each arc's output code, symbol and cost. Arc 0 of an unambiguous character is the identity."""
        is_ambiguous = self._n_arcs[place] > 0
        arc = np.minimum(self._first_arc[place] + arc_idx, len(self._arc_symbols) - 1)
        output = np.where(is_ambiguous, self._lattice.codes[arc], self.decoded[place])
        symbol = np.where(is_ambiguous, self._arc_symbols[arc], self.symbols[place])
        return output, symbol, is_ambiguous * self._lattice.costs[arc]

    def decode_side_by_side(self, starts: np.ndarray, ends: np.ndarray) -> None:
        position = starts
        end = ends
        context = self._contexts[starts].astype(np.int64)
        cost = np.zeros(len(starts))
        active, steps = np.arange(len(starts)), []
        while len(active):
            parents, arc_idx = expand_counts(
                np.maximum(self._n_arcs[position[active]], 1)
            )
            parents = active[parents]
            position = position[parents]
            end = end[parents]
            context = context[parents]
            cost = cost[parents]
            output, symbol, arc_cost = self._arcs(position, arc_idx)
            ngram = context << _BITS | symbol
            emits = output != EPSILON_CODE
            cost = cost + arc_cost + emits * self._model_costs[ngram]
            context = np.where(
                emits, ngram % (N_GRAMS >> _BITS) * (symbol != BOUNDARY), context
            )

            best = _argmin_per_state(position * N_GRAMS + context, cost)
            position = position[best] + 1
            end = end[best]
            context = context[best]
            cost = cost[best]
            steps.append(
                (
                    position - 1,
                    output[best],
                    parents[best],
                    np.flatnonzero(position == end),
                )
            )
            active = np.flatnonzero(position < end)

        best_paths = active
        for positions, output, parents, finished in reversed(steps):
            best_paths = np.concatenate([best_paths, finished])
            self.decoded[positions[best_paths]] = output[best_paths]
            best_paths = parents[best_paths]

    def _step(self, paths: tuple, arcs: tuple) -> tuple[tuple, array]:
        """Advance one character. Return the new contexts, with costs relative to the minimum, and backpointers."""
        best = {}
        model_costs = memoryview(self._model_costs)
        for parent, (context, cost) in enumerate(paths):
            for backpointer, (emits, symbol, arc_cost) in enumerate(
                arcs, parent * _MAX_ARCS
            ):
                next_context, total = context, cost + arc_cost
                if emits:
                    ngram = context << _BITS | symbol
                    next_context = ngram % (N_GRAMS >> _BITS) * (symbol != BOUNDARY)
                    total = total + model_costs[ngram]
                if next_context not in best or total < best[next_context][1]:
                    best[next_context] = next_context, total, backpointer
        contexts, costs, backpointers = zip(*sorted(best.values()))
        min_cost = min(costs)
        return tuple(zip(contexts, [cost - min_cost for cost in costs])), array(
            "H", backpointers
        )

    def decode_alone(self, start: int, end: int) -> None:
        """Decode a single span one character at a time. Steps are memoized, which speeds up repetitive text."""
        paths = ((int(self._contexts[start]), 0.0),)
        backpointers = array("H")
        path_counts = array("H")
        cached_step = lru_cache(4_096)(self._step)
        for chunk_start in range(start, end, _CHARACTERS_AT_ONCE):
            n_arcs = np.maximum(
                self._n_arcs[chunk_start : min(chunk_start + _CHARACTERS_AT_ONCE, end)],
                1,
            )
            offsets, arc_indices = expand_counts(n_arcs)
            outputs, symbols, costs = self._arcs(chunk_start + offsets, arc_indices)
            arcs = zip(
                (outputs != EPSILON_CODE).tolist(), symbols.tolist(), costs.tolist()
            )
            for count in n_arcs.tolist():
                paths, step_backpointers = cached_step(
                    paths, tuple(islice(arcs, count))
                )
                backpointers += step_backpointers
                path_counts.append(len(step_backpointers))
        best_arcs = bytearray()
        offset = len(backpointers)
        path_idx = 0
        for count in reversed(path_counts):
            offset -= count
            path_idx, arc_idx = divmod(backpointers[offset + path_idx], _MAX_ARCS)
            best_arcs.append(arc_idx)
        self.decoded[start:end] = self._arcs(
            np.arange(start, end), np.frombuffer(best_arcs, np.uint8)[::-1]
        )[0]


def decode_best_path(
    codes: np.ndarray, lattice: Lattice, model_costs: np.ndarray
) -> np.ndarray:
    """Return the best path's output per character: a code point or `EPSILON_CODE`. Ties keep the input character."""
    decoder = _ViterbiDecoder(codes, lattice, model_costs)
    starts, ends = _find_ambiguous_spans(lattice.places, decoder.symbols)
    is_long = ends - starts > _LONG_STRETCH
    for start, end in zip(starts[is_long].tolist(), ends[is_long].tolist()):
        decoder.decode_alone(start, end)
    starts, ends = starts[~is_long], ends[~is_long]
    batch_bounds = np.flatnonzero(
        is_run_start(np.cumsum(ends - starts) // _CHARACTERS_AT_ONCE)
    )[1:]
    for batch_starts, batch_ends in zip(
        np.split(starts, batch_bounds), np.split(ends, batch_bounds)
    ):
        decoder.decode_side_by_side(batch_starts, batch_ends)
    return decoder.decoded


@dataclass(frozen=True)
class CharacterModel:
    """Character 4-gram language model, stored as a table of `N_GRAMS` costs regardless of corpus size."""

    costs: np.ndarray

    def restore(self, texts: Sequence[str]) -> TextBlock:
        """Return the most likely deobfuscated form of `texts`, lowercased."""
        block = collapse_wide_spacing(truncate_long_runs(TextBlock.of(texts).lower()))
        decoded = decode_best_path(block.codes, build_lattice(block.codes), self.costs)
        return _delete_positions(
            TextBlock(decoded, block.bounds), np.flatnonzero(decoded == EPSILON_CODE)
        )


def fit_character_model(docs: DataFrame, column: str = "text") -> CharacterModel:
    """Fit on all 4-grams of every text, pre-aggregated per partition. An empty corpus gives a uniform model."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(N_GRAMS, np.int64)
        for batch in batches:
            for (texts,) in iter_text_blocks(batch.column(0)):
                count_ngrams(texts, counts)
        ngrams = np.flatnonzero(counts)
        yield pa.record_batch({"gram": ngrams, "count": counts[ngrams]})

    partial_counts = docs.select(column).mapInArrow(
        count_partition, "gram bigint, count bigint"
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(N_GRAMS, np.int64)
    counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()
    return CharacterModel(compute_ngram_costs(counts))


def with_deobfuscated_text(
    docs: DataFrame, model: CharacterModel, column: str = "text"
) -> DataFrame:
    """Add a `restored` column with the most likely deobfuscated text, lowercased. Null text gives an empty string.

    Time and memory are linear in the text length, even if every character is ambiguous.
    """
    return apply_kernel(
        docs, lambda texts: [model.restore(texts).texts()], "restored string", column
    )
