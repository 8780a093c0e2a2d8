from contextlib import ExitStack

import pytest

from sproutcast.llm.staging import frugal_settings, materialize

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_session_config_is_restored_only_after_last_overlapping_context_exits(
    spark, configure
):
    configure(ARROW_BATCH_BYTES_CONF, "48m")
    with ExitStack() as stack:
        with frugal_settings(spark):
            stack.enter_context(frugal_settings(spark))
        assert spark.conf.get(ARROW_BATCH_BYTES_CONF) == "4m"
    assert spark.conf.get(ARROW_BATCH_BYTES_CONF) == "48m"


def test_session_config_is_restored_after_failed_write(spark, configure):
    configure(ARROW_BATCH_BYTES_CONF, "48m")
    with pytest.raises(Exception, match="unreadable row"):
        materialize(
            spark.range(1).selectExpr(
                "if(id = 0, raise_error('unreadable row'), id) AS id"
            ),
            "failing",
        )
    assert spark.conf.get(ARROW_BATCH_BYTES_CONF) == "48m"
