"""Networks of bases that share trip requests or vehicles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.labels import base_code
from ridelake.operators.frames import aggregate_by
from ridelake.operators.graphs import connected_components


def find_base_networks(hv: DataFrame, fhv: DataFrame) -> DataFrame:
    """Return each base code with its network's id (the smallest code in it) and size.

    Two bases share an edge if they appear in the same row. A network is a connected component of that graph.
    """
    pairs = hv.select("dispatching_base_num", "originating_base_num").union(
        fhv.select("dispatching_base_num", "affiliated_base_number")
    )
    edges = pairs.select(*map(base_code, pairs.columns)).toDF("source", "target")
    components = connected_components(edges).toDF("base_code", "network_id")
    sizes = aggregate_by(components, "network_id", network_size=F.count("*"))
    return components.join(sizes, "network_id").select(
        "base_code", "network_id", "network_size"
    )
