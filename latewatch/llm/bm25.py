"""A BM25 inverted index with batched block-max WAND search (Ding and Suel, 2011).

Scores are normalized by each entry's self-score, so a single threshold works for entries of any
length. They are stored as fixed-point integers, which keeps all upper bounds exact.
"""

from dataclasses import dataclass

import numpy as np

from latewatch.llm.arrays import search_vocabulary, is_run_start, count_distinct_pairs

SCORE_SCALE = 2**24

# Standard BM25 parameters: term frequency saturation (k1) and length normalization (b).
_K1, _B = 1.2, 0.75


@dataclass(frozen=True)
class CollectionStats:
    """Collection-wide BM25 statistics. `n_holders` is the document frequency of each of an index's sorted terms."""

    n_entries: int
    n_occurrences: int
    n_holders: np.ndarray


@dataclass(frozen=True)
class Bm25Index:
    """Postings sorted by `key = term_id * n_entries + entry_id`, with each posting list split into blocks."""

    n_entries: int
    terms: np.ndarray
    term_max: np.ndarray
    term_last: np.ndarray
    keys: np.ndarray
    impacts: np.ndarray
    block_last_key: np.ndarray
    block_max: np.ndarray

    @classmethod
    def build(
        cls,
        entry_ids: np.ndarray,
        term_hashes: np.ndarray,
        n_entries: int,
        block_size: int = 16,
        whole: CollectionStats | None = None,
    ) -> "Bm25Index":
        """Build an index from term occurrences, given as parallel arrays of zero-based entry IDs and term hashes.

        When indexing a shard, pass the full collection's statistics as `whole` so scores match an unsharded index.
        """
        lengths = np.bincount(entry_ids, minlength=n_entries)
        entry_ids, term_hashes, term_freqs = count_distinct_pairs(
            entry_ids, term_hashes
        )
        terms, term_ids, doc_freqs = np.unique(
            term_hashes, return_inverse=True, return_counts=True
        )
        whole = whole or CollectionStats(n_entries, lengths.sum(), doc_freqs)
        idf = np.log1p(
            (whole.n_entries - whole.n_holders + 0.5) / (whole.n_holders + 0.5)
        )
        length_norm = _K1 * (
            1
            - _B
            + _B * lengths[entry_ids] * whole.n_entries / max(whole.n_occurrences, 1)
        )
        weights = idf[term_ids] * term_freqs * (_K1 + 1) / (term_freqs + length_norm)
        impacts = np.ceil(
            SCORE_SCALE * weights / np.bincount(entry_ids, weights)[entry_ids]
        ).astype(np.int64)

        keys = term_ids * n_entries + entry_ids
        order = np.argsort(keys)
        keys, impacts = keys[order], impacts[order]
        list_ends = np.cumsum(doc_freqs)
        list_starts = list_ends - doc_freqs
        block_starts = np.flatnonzero(
            (np.arange(len(keys)) - np.repeat(list_starts, doc_freqs)) % block_size == 0
        )
        return cls(
            n_entries=n_entries,
            terms=terms,
            term_max=np.maximum.reduceat(impacts, list_starts),
            term_last=entry_ids[order][list_ends - 1],
            keys=keys,
            impacts=impacts,
            block_last_key=np.maximum.reduceat(keys, block_starts),
            block_max=np.maximum.reduceat(impacts, block_starts),
        )

    def search(
        self, query_ids: np.ndarray, term_hashes: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, ...]:
        """Return every (query, entry, score) that meets `threshold`, given parallel query IDs and term hashes."""
        match_indices, term_ids = search_vocabulary(self.terms, term_hashes)
        return self.search_terms(query_ids[match_indices], term_ids, threshold)

    def search_terms(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, ...]:
        """Like `search`, but with terms given as indices into `terms`.

        Each query has one cursor per distinct term, and all queries advance in lockstep. The *pivot* is the
        first entry at which the summed per-term upper bounds reach the threshold. It is scored only if the
        summed maxima of the blocks that would contain it also reach the threshold; otherwise they are skipped.
        """
        min_score = max(1, int(np.ceil(threshold * SCORE_SCALE)))
        cursors = np.sort(query_ids * len(self.terms) + term_ids)
        query, term = np.divmod(cursors[is_run_start(cursors)], max(len(self.terms), 1))
        target = np.zeros_like(query)
        hits = [(query[:0], query[:0], query[:0])]
        while len(query):
            base = term * self.n_entries
            entry = self.keys[np.searchsorted(self.keys, base + target)] - base
            order = np.argsort(query * self.n_entries + entry)
            term, entry = term[order], entry[order]
            pivot = self._pivots(query, term, entry, min_score)
            is_active = (pivot < self.n_entries) & (self.term_last[term] >= pivot)
            query, term, entry, pivot = (
                values[is_active] for values in (query, term, entry, pivot)
            )

            is_start = is_run_start(query)
            starts = np.flatnonzero(is_start)
            group = np.cumsum(is_start) - 1
            base = term * self.n_entries
            in_prefix = entry <= pivot
            block = np.searchsorted(self.block_last_key, base + pivot)
            is_candidate = (
                np.add.reduceat(self.block_max[block] * in_prefix, starts) >= min_score
            )[group]

            scores = np.add.reduceat(
                self._impacts_at(base + pivot, is_candidate & in_prefix), starts
            )
            is_hit = scores >= min_score
            hits.append((query[starts[is_hit]], pivot[starts[is_hit]], scores[is_hit]))

            skip_to = np.minimum.reduceat(
                np.where(in_prefix, self.block_last_key[block] - base + 1, entry),
                starts,
            )
            target = np.maximum(
                entry, np.where(is_candidate, pivot + 1, skip_to[group])
            )
            has_more = self.term_last[term] >= target
            query, term, target = query[has_more], term[has_more], target[has_more]
        query_ids, entry_ids, scores = map(np.concatenate, zip(*hits))
        return query_ids, entry_ids, np.minimum(scores / SCORE_SCALE, 1.0)

    def _pivots(
        self, query: np.ndarray, term: np.ndarray, entry: np.ndarray, min_score: int
    ) -> np.ndarray:
        """Return the pivot of each cursor's query, or `n_entries` if none. Cursors must be sorted by query and entry."""
        is_start = is_run_start(query)
        max_impacts = self.term_max[term]
        starts = np.flatnonzero(is_start)
        group = np.cumsum(is_start) - 1
        upper_bound = np.cumsum(max_impacts)
        upper_bound -= (upper_bound - max_impacts)[starts][group]
        return np.minimum.reduceat(
            np.where(upper_bound >= min_score, entry, self.n_entries), starts
        )[group]

    def _impacts_at(self, keys: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Look up the impact of each key selected by `mask`. Unselected and missing keys get 0."""
        selected_indices = np.flatnonzero(mask)
        match_indices, postings = search_vocabulary(self.keys, keys[selected_indices])
        impacts = np.zeros(len(keys), np.int64)
        impacts[selected_indices[match_indices]] = self.impacts[postings]
        return impacts
