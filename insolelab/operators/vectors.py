"""Feature sets and their packing into model inputs."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from insolelab.schema import FEATURE_SET_NAMES, FEATURE_SETS


def feature_set(modality: str, name: str) -> tuple[str, ...]:
    """Columns of a named feature set, in the order the models see them."""
    return FEATURE_SETS[modality][name]


def select_feature_set(rows: DataFrame, modality: str, name: str) -> DataFrame:
    """recording_id, the set's columns in set order, and the label."""
    return rows.select("recording_id", *feature_set(modality, name), "label")


def assemble_vectors(eligible: DataFrame) -> DataFrame:
    """One row per modality, feature set and eligible row with the set's values as a dense array.

    Columns: modality, feature_set, recording_id, label, features (array<double>, unscaled).
    """

    def sets_for(modality: str):
        return F.array(
            *[
                F.struct(
                    F.lit(name).alias("feature_set"),
                    F.array(*[F.col(c).cast("double") for c in feature_set(modality, name)]).alias("features"),
                )
                for name in FEATURE_SET_NAMES
            ]
        )

    per_modality = F.when(F.col("modality") == "pressure", sets_for("pressure")).otherwise(sets_for("temperature"))
    return eligible.select("modality", "recording_id", "label", F.inline(per_modality)).select(
        "modality", "feature_set", "recording_id", "label", "features"
    )


def to_model_input(rows: DataFrame, columns: tuple[str, ...], keep: tuple[str, ...] = ("recording_id", "label")) -> DataFrame:
    """Pack ``columns``, in order, into an ML vector column ``features`` (no scaling)."""
    assembler = VectorAssembler(inputCols=list(columns), outputCol="features", handleInvalid="error")
    return assembler.transform(rows.select(*keep, *columns)).select(*keep, "features")
