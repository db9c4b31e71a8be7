"""Publish records from sales CSV files as JSON messages."""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillhouse.folders import ScratchSpace
from tillhouse.operators.csv_records import extract_headers, to_messages
from tillhouse.operators.numbering import get_max_id
from tillhouse.sources.drop_folder import read_sales_files
from tillhouse.sources.topics import Topic

log = logging.getLogger(__name__)


def publish_folder(spark: SparkSession, drop_folder: str, topic: Topic) -> int:
    """Publish a message for every data record in the sales files, valid or not, and return the message count.

    ``message_no`` starts at 1 and is ordered by file name, then position in the file. Consumers with
    last-write-wins semantics rely on this number rather than arrival order.
    """
    with ScratchSpace(spark) as scratch:
        records_df = read_sales_files(spark, drop_folder, scratch, outlined=True)
        headers_df = scratch.table(
            extract_headers(records_df.filter("is_header"), last_no=F.max("data_count"))
        )
        message_count = get_max_id(headers_df, "last_no")
        if not message_count:
            log.warning(
                "Nothing sent: no sales file with data records in %s.", drop_folder
            )
            return 0
        messages_df = to_messages(
            records_df.withColumnRenamed("data_no", "message_no"), headers_df
        )
        topic.publish(
            messages_df.select(
                "message_no", "file_name", "payload", "number_fields", "empty_fields"
            )
        )
    log.info("Sent %d messages from %s.", message_count, drop_folder)
    return message_count
