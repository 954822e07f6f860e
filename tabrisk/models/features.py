"""Build loan feature vectors from numeric measures, the one-hot encoded purpose and other categorical features."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml import Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.columns import column
from tabrisk.functions.numeric import finite_or_null
from tabrisk.functions.text import normalize_text
from tabrisk.models.categories import CategoricalFeature
from tabrisk.operators.cleaning import normalize_category
from tabrisk.operators.encoding import (
    MAX_DENSE_CATEGORIES,
    indicator_array,
    indicator_names,
    list_categories,
)
from tabrisk.schemas import MEASURES, PURPOSE

FEATURES_COL = "features"


@dataclass(frozen=True)
class FeatureConfig:
    """The features of a loan default model: numeric ``measures``, the purpose, and additional ``categories``.

    The purpose gets a dense one-hot encoding unless it is listed in ``categories``. The dense encoding raises
    an error if there are more than ``max_purposes`` distinct values.
    """

    measures: Sequence[str] = MEASURES
    categories: Sequence[CategoricalFeature] = ()
    max_purposes: int = MAX_DENSE_CATEGORIES

    @property
    def has_dense_purposes(self) -> bool:
        """True unless ``categories`` configures an encoding for the purpose."""
        return all(feature.column != PURPOSE for feature in self.categories)

    def input_names(self) -> list[str]:
        """Return the distinct input column names."""
        return list(
            dict.fromkeys(
                [
                    PURPOSE,
                    *self.measures,
                    *(feature.column for feature in self.categories),
                ]
            )
        )

    def input_columns(self) -> list[Column]:
        """Return the loan columns required to build these features."""
        return list(map(column, self.input_names()))


def list_purposes(loans: DataFrame, limit: int = MAX_DENSE_CATEGORIES) -> list[str]:
    """Return the distinct normalized purposes in code point order. Raises if there are more than ``limit``."""
    return list_categories(normalize_category(loans), PURPOSE, limit)


class FeatureEncoder(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """The pipeline stage that assembles the feature vector. It is saved along with the model.

    Null and non-finite measures are imputed with their fill values. A null or unseen purpose sets no indicator.
    """

    measures = Param(
        Params._dummy(),
        "measures",
        "the numeric input columns",
        TypeConverters.toListString,
    )
    fills = Param(
        Params._dummy(), "fills", "the fill of each measure", TypeConverters.toListFloat
    )
    purposes = Param(
        Params._dummy(),
        "purposes",
        "purposes with an indicator",
        TypeConverters.toListString,
    )
    encoded = Param(
        Params._dummy(),
        "encoded",
        "features made by earlier stages",
        TypeConverters.toListString,
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(encoded=[])

    @classmethod
    def of(
        cls,
        fill_values: Mapping[str, float],
        purposes: Sequence[str],
        encoded_columns: Sequence[str] = (),
    ) -> Self:
        """Create an encoder for the measures in ``fill_values``, followed by ``purposes`` and ``encoded_columns``."""
        params = {
            "measures": fill_values,
            "fills": fill_values.values(),
            "purposes": purposes,
            "encoded": encoded_columns,
        }
        return cls()._set(**{name: list(values) for name, values in params.items()})

    def measure_names(self) -> list[str]:
        """Return the numeric input column names."""
        return self.getOrDefault(self.measures)

    def input_names(self) -> list[str]:
        """Return the names of all loan columns that the encoder reads."""
        return [PURPOSE, *self.measure_names()]

    def feature_names(self) -> list[str]:
        """Return the names of the measures and purpose indicators, which come first in the feature vector."""
        return [
            *self.measure_names(),
            *indicator_names(PURPOSE, self.getOrDefault(self.purposes)),
        ]

    def _filled_measures(self) -> dict[str, Column]:
        fill_values = zip(self.measure_names(), self.getOrDefault(self.fills))
        return {
            name: F.coalesce(finite_or_null(column(name)), F.lit(fill_value))
            for name, fill_value in fill_values
        }

    def fill(self, loans: DataFrame) -> DataFrame:
        """Impute null and non-finite values so that every measure is a finite double."""
        return loans.withColumns(self._filled_measures())

    def likeness(self) -> Column:
        """Return a similarity key: a hash of the purpose and of whether each measure exceeds its fill value."""
        measures = zip(self._filled_measures().values(), self.getOrDefault(self.fills))
        return F.xxhash64(
            normalize_text(F.col(PURPOSE)),
            *[value > fill_value for value, fill_value in measures]
        )

    def _as_array(self) -> Column:
        indicators = indicator_array(
            normalize_text(F.col(PURPOSE)), self.getOrDefault(self.purposes)
        )
        return F.concat(F.array(*self._filled_measures().values()), indicators)

    def with_features(self, loans: DataFrame) -> DataFrame:
        """Add the measures and purpose indicators as the array ``features``, with their names as metadata."""
        return loans.select(
            "*",
            self._as_array().alias(
                FEATURES_COL, metadata={"names": self.feature_names()}
            ),
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        base_vector = array_to_vector(self._as_array())
        encoded_columns = self.getOrDefault(self.encoded)
        if not encoded_columns:
            return dataset.withColumn(FEATURES_COL, base_vector)
        base_features_df = dataset.select(
            "*",
            base_vector.alias(
                "_own", metadata={"ml_attr": {"num_attrs": len(self.feature_names())}}
            ),
        )
        return (
            VectorAssembler(
                inputCols=["_own", *encoded_columns], outputCol=FEATURES_COL
            )
            .transform(base_features_df)
            .drop("_own")
        )
