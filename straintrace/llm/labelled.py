"""Size-limited sampling of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, octet_length, when, xxhash64

from straintrace.execution import checkpointed, local_table
from straintrace.llm.columns import as_text, quoted_col
from straintrace.rules import SEED


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    key: str,
    text: str,
    label: str,
    max_examples: int,
    max_bytes: int,
    if_disputed: int,
) -> DataFrame:
    """Return `key, label, text` for a seeded sample of up to `max_examples` docs labelled 0 or 1.

    Texts are never truncated: documents are taken in sampling order, skipping any that would push
    the total over `max_bytes`. Null keys and labels are ignored, keys with conflicting labels get
    the label `if_disputed`, and duplicate keys keep their first text in sort order.
    """
    sample_hash = xxhash64("key", lit(SEED))
    label_col = quoted_col(label).cast("int")
    resolved_label = when(
        F.min(label_col) == F.max(label_col), F.min(label_col)
    ).otherwise(if_disputed)
    sampled_labels = (
        labels.filter(quoted_col(key).isNotNull() & quoted_col(label).isin(0, 1))
        .groupBy(quoted_col(key).alias("key"))
        .agg(resolved_label.alias("label"))
        .orderBy(sample_hash, "key")
        .limit(max_examples)
    )
    examples = checkpointed(
        docs.select(
            quoted_col(key).alias("key"), as_text(quoted_col(text)).alias("text")
        )
        .join(broadcast(sampled_labels), "key")
        .groupBy("key", "label")
        .agg(F.min("text").alias("text"))
    )
    remaining_bytes, excluded_keys = max_bytes, []
    for _, example_key, n_bytes in sorted(
        examples.select(sample_hash, "key", octet_length("text")).collect()
    ):
        if n_bytes <= remaining_bytes:
            remaining_bytes -= n_bytes
        else:
            excluded_keys.append((example_key,))
    excluded_df = local_table(
        docs.sparkSession, excluded_keys, examples.select("key").schema.toDDL()
    )
    return examples.join(broadcast(excluded_df), "key", "left_anti")
