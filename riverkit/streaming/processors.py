"""User logic with state per key, as Spark runs it (``transformWithStateInPandas``).

State lives in the RocksDB store (see :data:`riverkit.session.RECOMMENDED_CONF`) and is restored
after a restart from the stream's checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import DoubleType, StructField, StructType


class HottestSoFar(StatefulProcessor):
    """Per sensor, passes on each reading that is hotter than all earlier ones, the first included.
    Readings without a temperature, or with NaN, are left out."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.top = handle.getValueState("top", StructType([StructField("temperature", DoubleType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        top = self.top.get()[0] if self.top.exists() else float("-inf")
        # Within a batch only a reading above the top of earlier batches can be one: few are kept.
        new = [part[part["temperature"] > top] for part in rows]
        found = pd.concat(new).sort_values("seq")
        before = found["temperature"].cummax().shift(fill_value=top)
        found = found[found["temperature"] > before]
        if len(found):
            self.top.update((float(found["temperature"].iloc[-1]),))
            yield found[["seq", "id", "temperature"]]

    def close(self) -> None:
        return None
