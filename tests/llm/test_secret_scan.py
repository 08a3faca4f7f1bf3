"""Test secret scanning and redaction. All keys, tokens and passwords are synthetic."""

import random
import re
from dataclasses import replace

from tests.comparison import snapshot_files
from tests.llm.corpus import EDGE_CASE_ROWS, documents, multiset
from tests.made_up import make_df
from tickgrove.llm.secret_rules import BASE_RULES
from tickgrove.llm.secret_scan import BlobLedger, redact_secrets, scan_secrets

ACCESS = "AKIA" + "TEST" * 4
HEX = "0123456789abcdef" * 2
VERSIONS_SCHEMA = "path string, version int, text string"


def reference_spans(text):
    return sorted(
        (match.start(), rank, match.end(), rule.kind)
        for rank, rule in enumerate(BASE_RULES, 1)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )


def test_spans_match_reference_regex_search(spark, tmp_path, either_join):
    fragments = [
        ACCESS,
        ACCESS[:15],
        HEX,
        HEX[:31],
        "token",
        "API_key",
        "toKen",
        "to\u212aen",
        "secret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "1234567",
    ]
    rng = random.Random(0)
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(60))))
        for doc_id in range(300)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (None, HEX),
        (None, HEX),
        (-1, "token=secret = abcdefghij"),
        (-2, f"é {ACCESS} " * 20_000),
    ]
    findings_df = scan_secrets(documents(spark, rows), str(tmp_path), BASE_RULES)
    assert findings_df.columns.count("findings") == 1
    assert multiset(
        (row.doc_id, row.blob, *map(tuple, row.findings))
        for row in findings_df.collect()
    ) == multiset((doc_id, "extra", *reference_spans(text)) for doc_id, text in rows)


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path):
    history = [
        ("a.py", 1, f"key {ACCESS}"),
        ("a.py", 2, "removed"),
        ("copy.py", 2, f"key {ACCESS}"),
    ]
    ledger = BlobLedger(spark, str(tmp_path), BASE_RULES)
    assert ledger.scan(make_df(spark, VERSIONS_SCHEMA, history)) == 2 * 3

    history += [("a.py", 3, f"key {ACCESS}")]
    files_before = snapshot_files(tmp_path)
    assert (
        ledger.scan(make_df(spark, VERSIONS_SCHEMA, history)) == 0
        and snapshot_files(tmp_path) == files_before
    )

    history = make_df(spark, VERSIONS_SCHEMA, [*history, ("b.py", 3, "token=abcde")])
    assert ledger.scan(history) == 3
    expected_leaks = [("a.py", 1), ("copy.py", 2), ("a.py", 3)]
    assert multiset(
        ledger.with_findings(history)
        .filter("size(findings) > 0")
        .select("path", "version")
    ) == multiset(expected_leaks)

    strict_ledger = BlobLedger(
        spark, str(tmp_path), [replace(BASE_RULES[0], min_length=5), *BASE_RULES[1:]]
    )
    assert strict_ledger.scan(history) == 3
    findings_df = strict_ledger.with_findings(history).filter("size(findings) > 0")
    assert multiset(findings_df.select("path", "version")) == multiset(
        [*expected_leaks, ("b.py", 3)]
    )


def test_redaction_replaces_only_matched_spans(spark, tmp_path):
    private_key = "\n".join(
        [
            "-----BEGIN RSA PRIVATE KEY-----",
            "Proc-Type: made up",
            "-----END RSA PRIVATE KEY-----",
        ]
    )
    expected_by_input = {
        HEX: "[REDACTED]",
        f"😀 token = '{HEX}' and{ACCESS}{HEX}\ufeff!": "😀 [REDACTED]' and[REDACTED]\ufeff!",
        f"a {private_key} b ghp_{'X' * 36} c xoxb-{'1-' * 12}Z": "a [REDACTED] b [REDACTED] c [REDACTED]",
        f"db://user:madeup@host eyJ{'A' * 9}.eyJ{'B' * 9}.{'C' * 20}": "db[REDACTED]host [REDACTED]",
    }
    redacted_df = redact_secrets(
        documents(spark, [*EDGE_CASE_ROWS, *enumerate(expected_by_input)]),
        str(tmp_path),
    )
    assert multiset(redacted_df) == multiset(
        documents(spark, [*EDGE_CASE_ROWS, *enumerate(expected_by_input.values())])
    )


def test_unselected_text_column_is_pruned_before_findings_join(
    spark, tmp_path, nothing_is_small
):
    make_df(spark, VERSIONS_SCHEMA, [("a.py", 1, HEX)]).write.parquet(
        str(tmp_path / "versions")
    )
    findings_df = scan_secrets(
        spark.read.parquet(str(tmp_path / "versions")), str(tmp_path / "ledger")
    )
    join_node = (
        findings_df.select("path", "findings")
        ._jdf.queryExecution()
        .optimizedPlan()
        .child()
    )
    assert (
        "text" not in join_node.left().output().toString()
        and "text" not in join_node.left().schema().simpleString()
    )
