"""The landing audit agrees with Python's json module on the stored landing files."""

import json
import os

import pytest

from sensorlake.plans import queries as q


def _objects(name, content):
    """(parses, number of objects) of a landing file by the json module."""
    if name.endswith(".jsonl"):
        ok, count = True, 0
        for line in content.split("\n"):
            if not line.strip():
                continue
            try:
                obj = json.loads(line)
            except ValueError:
                ok = False
                continue
            if isinstance(obj, dict):
                count += 1
            else:
                ok = False
        return ok, count
    try:
        doc = json.loads(content)
    except ValueError:
        return False, 0
    if not isinstance(doc, list) or not all(isinstance(o, dict) for o in doc):
        return False, 0
    return True, len(doc)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_parse_and_object_counts_match_json_module(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    files = {r.file_name: r.content for r in q.read_input(spark, d, "landing_files").collect()}
    audit = {r.file_name: r for r in q.landing_file_audit_query(spark, d).collect()}
    assert set(audit) == set(files)
    loaded = {r.file_name for r in q.read_input(spark, d, "raw_readings").select("file_name").distinct().collect()}
    for name, content in files.items():
        ok, count = _objects(name, content)
        assert (audit[name].parse_ok, audit[name].objects) == (ok, count), name
        assert audit[name].already_loaded == (name in loaded)
        assert 0 <= audit[name].valid_objects <= audit[name].objects
