"""Features for the block classifier: each block's tag path, hashed words and page layout, packed into a row of bytes."""

import re
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np

from latewatch.llm.html_blocks import Block, Element, Page
from latewatch.llm.text import tokenize_words

N_NAMES, _WORD_BUCKETS, _N_MEASURES = 256, 96, 16
_PATH_BYTES = 2 * N_NAMES // 8
ROW_BYTES = _PATH_BYTES + _WORD_BUCKETS + _N_MEASURES
N_INPUTS = 2 * N_NAMES + _WORD_BUCKETS + _N_MEASURES

_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?:^|\s)(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]{2,}|[A-Z]{2,}")
_HIDDEN_PATTERN = re.compile(r"\shidden\b|display\s*:\s*none", re.IGNORECASE)
_SENTENCE_TERMINATORS = '.!?…。"”'


def names_of(tag: str, attributes: str) -> tuple[str, ...]:
    """Return an element's tag in angle brackets, the words in its class, id, role and itemprop, and "hidden" if hidden."""
    words = [
        word.lower()
        for value in _NAME_ATTRIBUTE_PATTERN.findall(attributes)
        for word in _NAME_TOKEN_PATTERN.findall(value)
    ]
    return f"<{tag}>", *words, *["hidden"] * bool(_HIDDEN_PATTERN.search(attributes))


def _leaf_names(element: Element) -> list[str]:
    return [f"in <{element.tag}>", f"under <{element.parent.tag}>"]


def extract_path_names(page: Page) -> list[str]:
    """Return the sorted, distinct names that occur in the page's tag paths."""
    names = {
        name
        for element in page.elements
        for name in names_of(element.tag, element.attributes)
    }
    return sorted(names.union(*(_leaf_names(block.element) for block in page.blocks)))


def _common_ancestor_depths(anchor: Element, elements: Sequence[Element]) -> list[int]:
    """Return the depth of each element's lowest common ancestor (LCA) with `anchor`."""
    depths = [0] * len(elements)
    while anchor.depth:
        depths[anchor.number], anchor = anchor.depth, anchor.parent
    for element in elements:
        depths[element.number] = depths[element.number] or depths[element.parent.number]
    return depths


def _routes(page: Page, names: Sequence[tuple[str, ...]]) -> list[int]:
    """Assign each element a path ID, shared by elements whose paths have the same names at every level."""
    path_ids, id_by_path = [0], {}
    for element in page.elements[1:]:
        path_ids.append(
            id_by_path.setdefault(
                (path_ids[element.parent.number], names[element.number]),
                len(id_by_path) + 1,
            )
        )
    return path_ids


def _non_link_length(block: Block) -> int:
    return max(len(block.text) - block.n_linked, 1)


class _PageLandmarks:
    """The locations of a page's headline and densest text container. `path_ids` holds each element's tag path ID."""

    def __init__(self, page: Page, path_ids: Sequence[int]) -> None:
        self._blocks, self._routes = page.blocks, path_ids
        self._in_parent, self._in_grandparent, self._on_route = (
            [0] * len(path_ids) for _ in range(3)
        )
        lengths = list(map(_non_link_length, page.blocks))
        for (_, element, _, _), length in zip(page.blocks, lengths):
            self._in_parent[element.parent.number] += length
            self._in_grandparent[element.parent.parent.number] += length
            self._on_route[path_ids[element.number]] += length
        self._total = sum(lengths)
        self._densest = page.elements[self._in_parent.index(max(self._in_parent))]
        self._near_densest = _common_ancestor_depths(self._densest, page.elements)

        self._headline_no = max(
            range(len(lengths)),
            key=lambda i: (page.blocks[i].element.tag == "h1", lengths[i]),
        )
        self.near_headline = _common_ancestor_depths(
            page.blocks[self._headline_no].element, page.elements
        )
        lead_idx = next(
            (i for i in range(self._headline_no + 1, len(lengths)) if lengths[i] > 40),
            self._headline_no,
        )
        self._story_depth = self.near_headline[page.blocks[lead_idx].element.number]

    def measures(self) -> Iterator[tuple[float, ...]]:
        """Yield each block's text statistics and its position relative to the previous block and the landmarks."""
        headline = self._blocks[self._headline_no].element
        prev_depth = 0
        prev_path_id = None
        for block_idx, (text, element, n_linked, shared_depth) in enumerate(
            self._blocks
        ):
            path_id = self._routes[element.number]
            headline_lca_depth = self.near_headline[element.number]
            yield (
                len(text) / 60,
                len(text) / 400,
                n_linked / len(text),
                text[-1] in _SENTENCE_TERMINATORS,
                (prev_depth - shared_depth) / 4,
                (element.depth - shared_depth) / 4,
                path_id == prev_path_id,
                self._in_parent[element.parent.number] / self._total,
                self._in_grandparent[element.parent.parent.number] / self._total,
                self._on_route[path_id] / self._total,
                (headline.depth - 1 - headline_lca_depth) / 3,
                (element.depth - headline_lca_depth) / 5,
                (self._densest.depth - self._near_densest[element.number]) / 2,
                headline_lca_depth < self._story_depth,
                block_idx >= self._headline_no,
                headline.tag == "h1",
            )
            prev_depth, prev_path_id = element.depth, path_id


class BlockEncoder:
    """Encodes blocks with a vocabulary of at most `N_NAMES` path names. Unknown names are ignored."""

    def __init__(self, vocabulary: Sequence[str]) -> None:
        self._bits = {
            name: 1 << index for index, name in enumerate(vocabulary[:N_NAMES])
        }

    def _mask(self, names: Sequence[str]) -> int:
        return sum({self._bits.get(name, 0) for name in names})

    def _paths(
        self,
        page: Page,
        names: Sequence[tuple[str, ...]],
        headline_lca_depths: Sequence[int],
    ) -> Iterator[bytes]:
        """Yield two bitmasks per block: its full tag path, and the part after it diverges from the headline's path.

        The second distinguishes a real sidebar from a page-level wrapper that is merely named "with-sidebar".
        """
        masks = [0]
        for element in page.elements[1:]:
            element_mask = self._mask(names[element.number])
            diverges = headline_lca_depths[element.number] < element.depth
            masks.append(
                masks[element.parent.number]
                | element_mask
                | element_mask << (N_NAMES * diverges)
            )
        for block in page.blocks:
            yield (
                masks[block.element.number] | self._mask(_leaf_names(block.element))
            ).to_bytes(_PATH_BYTES)

    def encode(self, pages: Sequence[Page]) -> np.ndarray:
        """Encode every block in `pages` as a row of `ROW_BYTES` bytes."""
        cached_names_of = cache(names_of)
        paths = []
        layout_features = []
        for page in filter(lambda page: page.blocks, pages):
            names = [
                cached_names_of(element.tag, element.attributes)
                for element in page.elements
            ]
            landmarks = _PageLandmarks(page, _routes(page, names))
            paths += self._paths(page, names, landmarks.near_headline)
            layout_features += landmarks.measures()
        words = tokenize_words([block.text for page in pages for block in page.blocks])
        flat_indices = words.owners() * _WORD_BUCKETS + (
            words.hashes % _WORD_BUCKETS
        ).astype(np.int64)
        counts = np.bincount(
            flat_indices, minlength=len(paths) * _WORD_BUCKETS
        ).reshape(-1, _WORD_BUCKETS)
        term_freqs = counts / (np.diff(words.bounds)[:, None] + 2)
        quantized = np.rint(
            255
            * np.hstack(
                [term_freqs, np.reshape(layout_features, (-1, _N_MEASURES)).clip(0, 1)]
            )
        ).astype(np.uint8)
        return np.hstack(
            [
                np.frombuffer(b"".join(paths), np.uint8).reshape(-1, _PATH_BYTES),
                quantized,
            ]
        )


def to_network_inputs(rows: np.ndarray, dtype: type = np.float32) -> np.ndarray:
    """Unpack each encoded row into the network's `N_INPUTS` input features."""
    return np.hstack(
        [
            np.unpackbits(rows[:, :_PATH_BYTES], axis=1),
            rows[:, _PATH_BYTES:] / dtype(128),
        ],
        dtype=dtype,
    )
