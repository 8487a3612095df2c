"""Files delivered, cut off and sent again; the lines are made up for the test."""

from __future__ import annotations

import os
import shutil

from lakeload.sources.deliveries import DeliveredFiles


def write(folder: str, files: dict[str, str]) -> str:
    for name, text in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as file:
            file.write(text)
    return folder


def actions(taken):
    return {t.file_name: (t.action, t.records, t.loaded) for t in taken}


def test_new_replaced_and_unchanged_files(spark, scratch):
    store = DeliveredFiles(spark, f"{scratch}/store")
    xml = '<Actions>\n<Action ActionType="NEW">\n<Customer/></Action>\n<Action ActionType="INACT"></Action></Actions>'
    first = {"Batch1/Trade.txt": "1|a\n2|é\n", "Batch1/FINWIRE2015Q1": "x\n", "Batch1/CustomerMgmt.xml": xml, "Batch1/Account.txt": ""}
    one = write(f"{scratch}/1", first)
    assert actions(store.take(one)) == {
        "Batch1/Trade.txt": ("new", 2, 2), "Batch1/FINWIRE2015Q1": ("new", 1, 1), "Batch1/CustomerMgmt.xml": ("new", 2, 2), "Batch1/Account.txt": ("new", 0, 0),
    }
    # Nothing has changed, so no file is read and no version made.
    version = store.table.versions()
    assert {a for a, _, _ in actions(store.take(one)).values()} == {"unchanged"} and store.table.versions() == version

    second = first | {"Batch1/Trade.txt": "2|é\n1|a\n", "Batch1/Account.txt": "9\n", "Batch2/Trade.txt": "I|1|3|b\n"}
    found = actions(store.take(write(f"{scratch}/2", second)))
    assert found == {
        "Batch1/Trade.txt": ("replaced", 2, 2), "Batch1/FINWIRE2015Q1": ("unchanged", 1, 0), "Batch1/CustomerMgmt.xml": ("unchanged", 2, 0),
        "Batch1/Account.txt": ("replaced", 1, 1), "Batch2/Trade.txt": ("new", 1, 1),
    }
    tables = store.tables()
    lines = [(r.batch_id, r.file_name, r.raw_line) for r in tables["trade_lines"].orderBy("rec_id").collect()]
    assert lines == [(1, "Batch1/Trade.txt", "2|é"), (1, "Batch1/Trade.txt", "1|a"), (2, "Batch2/Trade.txt", "I|1|3|b")]
    assert [r.action_xml.count("Action>") for r in tables["customer_actions"].collect()] == [1, 1]
    assert tables["cash_lines"].collect() == []


def test_a_stop_before_the_commit_loads_the_file_again(spark, scratch, monkeypatch):
    store = DeliveredFiles(spark, f"{scratch}/store")
    folder = write(f"{scratch}/1", {"Batch1/Trade.txt": "1|a\n"})
    store.take(folder)
    changed = shutil.copytree(folder, f"{scratch}/2")
    write(changed, {"Batch1/Trade.txt": "1|a\n2|b\n"})

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(store.table, "switch", stop)
        try:
            store.take(changed)
        except RuntimeError:
            pass
    assert store.tables()["trade_lines"].count() == 1
    assert actions(store.take(changed)) == {"Batch1/Trade.txt": ("replaced", 2, 2)}
    assert store.tables()["trade_lines"].count() == 2
