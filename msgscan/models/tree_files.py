"""Hands trees to MLlib as a saved model, so that they are scored, saved and loaded like any that it fitted."""

import json
import time
from collections.abc import Sequence
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import SparkSession

from msgscan.session import get_checkpoint_dir
from msgscan.sources import filesystem
from msgscan.sources.tables import create_small_df

_MEMBERS = {
    RandomForestClassificationModel: "classification.DecisionTreeClassificationModel",
    GBTClassificationModel: "regression.DecisionTreeRegressionModel",
}
_SPLIT = """
    named_struct(
        'featureIndex', int(feature),
        'leftCategoriesOrThreshold', if(feature < 0, array(), array(threshold)),
        'numCategories', -1)"""


def build_node_table(levels: Sequence[SimpleNamespace], cuts: np.ndarray) -> pa.Table:
    """One tree's nodes, numbered level by level."""
    cells = np.concatenate([level.cell[1:] for level in levels])
    rows, total = np.hstack([level.sums[:, 1:] for level in levels])
    split = cells >= 0
    return pa.table(
        {
            "id": np.arange(len(cells)),
            "n": rows,
            "total": total,
            "gain": np.where(
                split, np.concatenate([level.gain[1:] for level in levels]), -1
            ),
            "left_id": np.where(split, 2 * split.cumsum() - 1, -1),
            "right_id": np.where(split, 2 * split.cumsum(), -1),
            "feature": cells // cuts.shape[1],
            "threshold": cuts.ravel()[cells],
        }
    )


def as_model[Fitted: Model](
    spark: SparkSession,
    kind: type[Fitted],
    learner: Estimator,
    trees: Sequence[pa.Table],
    weights: Sequence[float],
    features: int,
    statistics: str,
) -> Fitted:
    """`statistics` is the SQL for a node's prediction, impurity and impurityStats, from its `n` and `total`."""

    def described(name: str, uid: str, parameters: dict, **more: int) -> str:
        origin = {"class": f"org.apache.spark.ml.{name}", "sparkVersion": spark.version}
        settings = {
            "uid": uid,
            "timestamp": int(1000 * time.time()),
            "paramMap": parameters,
            "defaultParamMap": {},
        }
        return json.dumps(origin | settings | more)

    numbers = np.repeat(
        np.arange(len(trees), dtype=np.int32), [len(tree) for tree in trees]
    )
    nodes = spark.createDataFrame(
        pa.concat_tables(trees).append_column("treeID", [numbers]).combine_chunks()
    )
    node = f"""
        struct(int(id) AS id, {statistics}, bigint(n) AS rawCount, gain, int(left_id) AS leftChild,
            int(right_id) AS rightChild, {_SPLIT} AS split) AS nodeData"""
    members = (
        (no, described(_MEMBERS[kind], f"tree_{no}", {}), weight)
        for no, weight in enumerate(weights)
    )
    members = create_small_df(
        spark, members, "treeID int, metadata string, weights double"
    )
    parameters = {
        parameter.name: value for parameter, value in learner.extractParamMap().items()
    }
    sizes = {"numFeatures": features, "numClasses": 2, "numTrees": len(trees)}
    whole = described(
        f"classification.{kind.__name__}", learner.uid, parameters, **sizes
    )

    folder = filesystem.OwnFolder(spark, get_checkpoint_dir(spark), "trees")
    try:
        nodes.selectExpr("treeID", node).coalesce(1).write.parquet(
            filesystem.join(folder.path, "data")
        )
        members.coalesce(1).write.parquet(filesystem.join(folder.path, "treesMetadata"))
        filesystem.write_text(
            spark, filesystem.join(folder.path, "metadata", "part-00000"), whole
        )
        return kind.load(folder.path)
    finally:
        folder.remove(set(folder.children()))
