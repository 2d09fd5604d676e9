"""Text classification for any partially labelled table of documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltone.operators.cleaning import Cleaner
from reeltone.operators.naive_bayes import count_terms_by_class, build_model_from_counts
from reeltone.operators.rows import deduplicate_by_text, require_columns
from reeltone.operators.scoring import Scorer


def classify_unlabelled(
    documents_df: DataFrame,
    labels_df: DataFrame,
    cleaner: Cleaner,
    *,
    id_column: str,
    text_column: str,
    label_column: str,
) -> DataFrame:
    """Fit naive Bayes on the documents labelled 0 or 1, deduplicated by text, and score the rest.

    ``labels_df`` must have at most one row per id. The result contains the id, ``n_known``
    (in-vocabulary term occurrences), ``margin`` and the 0/1 ``prediction``.
    """
    texts_df = require_columns(documents_df, id_column, text_column).select(
        id_column, text_column
    )
    valid_labels_df = (
        require_columns(labels_df, id_column, label_column)
        .filter(F.col(label_column).isin(0, 1))
        .select(id_column, F.col(label_column).alias("label"))
    )
    train_df = deduplicate_by_text(
        texts_df.join(valid_labels_df, id_column), text_column, (id_column,)
    )
    model = build_model_from_counts(
        count_terms_by_class(cleaner.clean(train_df, text_column)), cleaner
    )
    scored_df = Scorer(model).score(
        texts_df.join(valid_labels_df, id_column, "left_anti"), text_column
    )
    prediction = (F.col("margin") > 0).cast("int").alias("prediction")
    return scored_df.select(id_column, "n_known", "margin", prediction)
