"""Pushing messages: through a caller's transport, and to a folder. The messages are made up for the tests."""

from __future__ import annotations

import pytest

from candlewick.sinks import push


def message_stream(spark, path):
    messages = [(f'{{"product_id":"A","start_time":"{k}","close":{k}.5}}',) for k in range(5)]
    spark.createDataFrame(messages, "json string").write.parquet(f"{path}/in")
    return spark.readStream.schema("json string").parquet(f"{path}/in").writeStream.trigger(availableNow=True)


def test_folder_receiver_takes_a_file_uri_and_repeats_replace(spark, tmp_path):
    root = f"file:{tmp_path}/inbox"
    writer = message_stream(spark, tmp_path).option("checkpointLocation", f"{tmp_path}/ck")
    push.push_to(writer, push.FolderReceiver(root)).start().awaitTermination()
    assert push.read_folder_messages(spark, root).count() == 5
    push.FolderReceiver(root).receive(spark.read.parquet(f"{tmp_path}/in"), 0)  # the batch is sent again
    assert push.read_folder_messages(spark, root).count() == 5
    assert sorted(r.start_time for r in push.receiver_state(push.read_folder_messages(spark, root)).collect()) == list("01234")


def test_transport_gets_every_message_and_its_failure_stops_the_query(spark, tmp_path):
    class Transport:
        def __init__(self, path, fail):
            self.file, self.fail = open(path, "a", encoding="utf-8"), fail

        def send(self, text):
            if self.fail:
                raise ConnectionError("receiver is gone")
            self.file.write(text + "\n")

        def close(self):
            self.file.close()

    writer, path = message_stream(spark, tmp_path), str(tmp_path)
    with pytest.raises(Exception, match="receiver is gone"):
        query = push.push_to(writer.option("checkpointLocation", f"{path}/ck"), lambda part, epoch: Transport(f"{path}/lost-{part}", True))
        query.start().awaitTermination()
    # The failed batch was not committed, so a restart sends all of it.
    push.push_to(writer.option("checkpointLocation", f"{path}/ck"), lambda part, epoch: Transport(f"{path}/got-{part}", False)).start().awaitTermination()
    assert sum(len(file.read_text().splitlines()) for file in tmp_path.glob("got-*")) == 5
