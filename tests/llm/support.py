"""Small synthetic corpora and reference implementations of the operators."""

import random
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lateclock.llm.jobs import END_ID, default_encoder

# Synthetic texts that tend to break tokenizers and parsers.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \x0b\x0c\r",
    "one",
    "Two words",
    "it's  they're\n\nwe'll 'tis I'M",
    "ÉCOLE Straße İstanbul naïve\u00a0 \u2003 \u3000 x\u0085 y",
    "漢字だけの文章です。😀👩‍👩‍👧 \U000e0041",
    "a\x00b \x1c \x1f c <|endoftext|> d <s> </s>",
    "   padded   12345 3.14e10 $$$ ... !!! ",
]
# Names that operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """score row place node key rank label toxicity quality_score fingerprint ids length
    start component_id slice before host path verdict rule copies cell block kept""".split()


def prose(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = "ta ne ri so lu ma ke di po va".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
    )


def labels(spark: SparkSession, values: Sequence[int | None]) -> DataFrame:
    ids = pa.array(range(len(values)), pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "label": pa.array(values, pa.int32())})
    )


def embeddings(
    spark: SparkSession, vectors: Iterable, ids: Iterable | None = None
) -> DataFrame:
    values = [v.tolist() if isinstance(v, np.ndarray) else v for v in vectors]
    columns = {
        "vec_id": pa.array(range(len(values)) if ids is None else ids, pa.int64()),
        "embedding": pa.array(values, pa.list_(pa.float32())),
    }
    return spark.createDataFrame(pa.table(columns))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def reference_token_ids(texts: Sequence[str | None]) -> list[list[int]]:
    """Encode each full text directly with the tokenizer and append `END_ID`."""
    tokenizer = default_encoder().load()
    return [
        tokenizer.encode(t or "", add_special_tokens=False).ids + [END_ID]
        for t in texts
    ]
