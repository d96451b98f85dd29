"""Extract the main text of web pages by classifying text blocks with a recurrent network.

A page is a sequence of text blocks. A bidirectional LSTM reads their tag paths and hashed words
(Leonhardt, Anand and Khosla, 2020), so each prediction uses the whole page as context: a short line inside
the article is kept, while a long comment below it is dropped. Inference runs per partition, without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.functions.draws import DEFAULT_SEED
from latewatch.llm.block_features import (
    N_INPUTS,
    N_NAMES,
    ROW_BYTES,
    BlockEncoder,
    extract_path_names,
    to_network_inputs,
)
from latewatch.llm.html_blocks import Page
from latewatch.llm.learning import Adam, sample_ids
from latewatch.llm.lstm import BidirectionalLstm
from latewatch.llm.tasks import apply_kernel
from latewatch.sources.scratch import materialize

_PAGES_PER_BATCH = 24


def _count_blocks(pages: Sequence[Page]) -> np.ndarray:
    return np.array([len(page.blocks) for page in pages])


@dataclass(frozen=True)
class BlockLabeller:
    encoder: BlockEncoder
    network: BidirectionalLstm

    def main_texts(self, sources: Sequence[str]) -> list[str]:
        pages = [Page(source) for source in sources]
        is_main = iter(
            (
                self.network.margins(
                    to_network_inputs(self.encoder.encode(pages)), _count_blocks(pages)
                )
                > 0
            ).tolist()
        )
        return [
            "\n".join([block.text for block in page.blocks if next(is_main)])
            for page in pages
        ]


def derive_block_labels(page: Page, main_text: str) -> list[bool]:
    """Label each block by whether it matches the next line of `main_text`. Lines matching no block are skipped."""
    block_texts = {block.text for block in page.blocks}
    lines = [
        line
        for line in (" ".join(line.split()) for line in reversed(main_text.split("\n")))
        if line in block_texts
    ]
    return [
        bool(lines and block.text == lines[-1] and lines.pop()) for block in page.blocks
    ]


def _collect_path_names(sources: Sequence[str]) -> list[list[list[str]]]:
    return [[extract_path_names(Page(source)) for source in sources]]


def encode_examples(
    encoder: BlockEncoder, sources: Sequence[str], main_texts: Sequence[str]
) -> list[bytes]:
    """Serialize each page as its encoded blocks, each followed by a label byte."""
    pages = [Page(source) for source in sources]
    labels = [
        label
        for page, text in zip(pages, main_texts)
        for label in derive_block_labels(page, text)
    ]
    rows = np.column_stack([encoder.encode(pages), np.array(labels, np.uint8)])
    return [
        page_rows.tobytes()
        for page_rows in np.split(rows, np.cumsum(_count_blocks(pages))[:-1])
    ]


def train_network(
    examples: Sequence[bytes], n_steps: int, seed: int
) -> BidirectionalLstm:
    """Train the LSTM on batches of similar-length pages, since the longest page determines a batch's cost."""
    pages = [
        np.frombuffer(example, np.uint8).reshape(-1, ROW_BYTES + 1)
        for example in sorted(examples)
    ]
    lengths = np.array([len(page) for page in pages])
    rng = np.random.default_rng(seed)
    network = BidirectionalLstm(N_INPUTS, rng)
    optimizer, batches = Adam(network.weights), []
    for step in range(n_steps):
        if not batches:
            length_order = np.argsort(lengths * rng.lognormal(0, 0.25, len(pages)))
            batches = np.array_split(length_order, -(-len(pages) // _PAGES_PER_BATCH))
        batch = batches.pop(rng.integers(len(batches)))
        rows = np.vstack([pages[page_idx] for page_idx in batch])
        gradients = network.gradients(
            to_network_inputs(rows[:, :-1]), lengths[batch], rows[:, -1]
        )
        optimizer.step(gradients, 0.012 * min(1, 1.5 - 1.5 * step / n_steps))
    return network


def fit_block_labeller(
    labelled_pages: DataFrame,
    max_pages: int = 6_000,
    max_blocks: int = 300,
    n_steps: int = 800,
    seed: int = DEFAULT_SEED,
) -> BlockLabeller:
    """Fit a labeller on pages with columns `page_id`, `html` and `text` (the main text, one block per line).

    Trains on a seeded sample of at most `max_pages` pages, excluding those with more than `max_blocks` blocks.
    """
    sampled_ids = sample_ids(labelled_pages, "page_id", max_pages, seed)
    pages = labelled_pages.join(F.broadcast(sampled_ids), "page_id").groupBy("page_id")
    pages = materialize(
        pages.agg(F.max(F.struct("html", "text")).alias("page")).select("page.*")
    )

    path_names = apply_kernel(pages, _collect_path_names, "names array<string>", "html")
    name_counts = (
        path_names.select(F.explode("names").alias("name"))
        .groupBy("name")
        .count()
        .filter(F.col("count") > 3)
    )
    encoder = BlockEncoder(
        [row.name for row in name_counts.orderBy(F.desc("count"), "name").take(N_NAMES)]
    )

    encoded_df = apply_kernel(
        pages,
        lambda *columns: [encode_examples(encoder, *columns)],
        "blocks binary",
        "html",
        "text",
    )
    valid_df = encoded_df.select("blocks").filter(
        F.length("blocks").between(1, max_blocks * (ROW_BYTES + 1))
    )
    examples = valid_df.toArrow()["blocks"].to_pylist()
    if not examples:
        raise ValueError("no labelled page has any text to learn from")
    return BlockLabeller(encoder, train_network(examples, n_steps, seed))


def with_main_text(
    pages: DataFrame, labeller: BlockLabeller, column: str = "html"
) -> DataFrame:
    """Add a `text` column with the article's blocks in page order, one per line.

    Character references are decoded and whitespace is collapsed. Any string is accepted, including malformed
    HTML. A null page, or one without an article, gives an empty string.
    """
    return apply_kernel(
        pages, lambda sources: [labeller.main_texts(sources)], "text string", column
    )
