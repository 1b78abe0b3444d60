import hashlib

from strata.llm import secret_scan


def test_every_long_string_of_a_word_is_a_candidate(spark):
    # Made-up strings for this test: no real commit, key or address.
    commit, secret = hashlib.sha1(b"a").hexdigest(), hashlib.sha256(b"b").hexdigest()[:36]
    rows = [
        (1, f'{{"commit":"{commit}","api_key":"{secret}"}}', "api_key"),
        (2, f"see https://host.example/long/path?token={secret}&x=1", "token="),
        (3, f"{commit},password,{secret},end", "password"),
        (4, f"AWS_SECRET_ACCESS_KEY={secret}==", "SECRET_ACCESS_KEY="),
    ]
    texts = spark.createDataFrame([(i, None, text) for i, text, _ in rows], "id long, path string, text string")
    found = {(r.id, r.found.rstrip("=")): r.before for r in secret_scan.candidates(texts).collect()}
    for i, _, name in rows:
        assert name in found[i, secret]
        assert "commit" not in found[i, secret]
    assert (1, commit) in found and (3, commit) in found and (2, "//host.example/long/path") in found
