"""Where jobs keep intermediate tables."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from wrenchworks.session import checkpoint_dir


def session(master: str, **settings: str) -> SimpleNamespace:
    """A made-up session with ``spark.`` settings, whose names have underscores for dots."""
    chosen = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: chosen[-1] if chosen else None,
        setCheckpointDir=chosen.append,
        getConf=dict,
    )
    return SimpleNamespace(sparkContext=context, conf={f"spark.{k.replace('_', '.')}": v for k, v in settings.items()})


def test_a_cluster_must_name_its_shared_folder():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_dir(session("yarn", sql_warehouse_dir="/warehouse"))
    assert checkpoint_dir(session("yarn", checkpoint_dir="hdfs:///shared")) == "hdfs:///shared"


def test_a_local_session_may_use_its_output_root():
    assert checkpoint_dir(session("local[4]", sql_warehouse_dir="/warehouse")) == "/warehouse/_checkpoints"
