"""Text normalisation as a stage of a ``pyspark.ml`` pipeline."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from moodmill.operators.normaliser import MIN_WORD_LENGTH, Normaliser
from moodmill.sources.store import StoredTable


class NormalisingStage(
    Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Lemmatise ``inputCol`` into the array column ``outputCol``. No fitting is required."""

    rulesFolder = Param(
        Params._dummy(), "rulesFolder", "stored word rules", TypeConverters.toString
    )
    idCol = Param(
        Params._dummy(),
        "idCol",
        "column that tells rows apart",
        TypeConverters.toString,
    )
    minLength = Param(
        Params._dummy(), "minLength", "shortest word kept", TypeConverters.toInt
    )

    @keyword_only
    def __init__(
        self,
        *,
        inputCol=None,
        outputCol=None,
        rulesFolder=None,
        idCol=None,
        minLength=None,
    ):
        super().__init__()
        self._setDefault(outputCol="tokens", idCol="row_id", minLength=MIN_WORD_LENGTH)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        rules = StoredTable(
            dataset.sparkSession, self.getOrDefault(self.rulesFolder)
        ).read()
        normaliser = Normaliser(rules, self.getOrDefault(self.minLength))
        id_col = self.getOrDefault(self.idCol)
        tokens = normaliser.tokens(dataset, self.getInputCol(), [id_col])
        return dataset.join(
            tokens.withColumnRenamed("tokens", self.getOutputCol()), id_col
        )
