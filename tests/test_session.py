"""Session settings the engine expects, and the large-cluster settings helper."""

from __future__ import annotations

from rosterline.session import ENGINE_CONF, scale_conf
from rosterline.streaming.membership_state import ROCKSDB_PROVIDER


def test_engine_settings_pin_utc_and_adaptive_execution():
    assert ENGINE_CONF["spark.sql.session.timeZone"] == "UTC"
    assert ENGINE_CONF["spark.sql.adaptive.enabled"] == "true"
    assert ENGINE_CONF["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert ENGINE_CONF["spark.ui.enabled"] == "false"


def test_scale_settings_grow_with_the_cluster():
    small, large = scale_conf(64), scale_conf(8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 200
    assert int(large["spark.sql.shuffle.partitions"]) == 24000
    assert large["spark.sql.adaptive.advisoryPartitionSizeInBytes"] == "256m"
    assert large["spark.sql.files.maxPartitionBytes"] == "256m"
    assert large["spark.sql.streaming.stateStore.providerClass"] == ROCKSDB_PROVIDER
    assert all(large[k] == v for k, v in ENGINE_CONF.items())
