import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from labourpanel.llm import queries, url_filter
from tests.llm.support import VOCABULARY, get_executed_plan
from tests.support import assert_rows_equal, create_dataframe, collect_tuples

EXAMPLES_SCHEMA = "url string, is_rejected boolean"


def test_filter_applies_longest_matching_rule_and_handles_malformed_urls(spark):
    cases = [
        (
            "https://WWW.Example.com/en/1?x#y",
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://a.example.com/en/",
            "a.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (
            "http://a.example.com/en/",
            "a.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("x://net/fr/a://b\nc", "net", "/fr/a://b\nc", "net/fr/", "block"),
        ("http://É.com?q=/", "É.com", "", None, None),
        ("http://a.com:80/" + "x" * 20_000, "a.com:80", "/" + "x" * 20_000, None, None),
        ("example.com/en/", "", "", None, None),
        ("", "", "", None, None),
        (None, "", "", None, None),
    ]
    pages_df = create_dataframe(
        spark, "url string, rule int", [(case[0], 1) for case in cases]
    )
    result_df = url_filter.filter_urls(pages_df, queries.URL_RULES)
    assert "Python" not in get_executed_plan(result_df)
    rows = collect_tuples(result_df)
    assert Counter((*row[:4], row[3] and row[4]) for row in rows) == Counter(cases)
    assert all(
        row[4] == ("block" if row[6] > 0.5 else "allow") for row in rows if not row[3]
    )


def test_log_ratios_match_reference_witten_bell_models(spark, without_broadcasts):
    examples = [("abcab", False), ("abd𝒳", False), ("bcd", True), ("bcb\n", True)]

    def extract_ngrams(url):
        padded = "\x02\x02" + url + "\x03"
        return [(padded[i - 2 : i], padded[i]) for i in range(2, len(padded))]

    def log_likelihood(url, target_label):
        ngram_counts = defaultdict(Counter)
        for context, character in (
            ngram
            for train_url, label in examples
            if label == target_label
            for ngram in extract_ngrams(train_url)
        ):
            for start in range(3):
                ngram_counts[context[start:]][character] += 1
        total = 0
        for context, character in extract_ngrams(url):
            probability = 1 / 256
            for counts in filter(
                None, (ngram_counts[context[start:]] for start in (2, 1, 0))
            ):
                probability = (counts[character] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
            total += math.log(probability)
        return total

    urls = ["abc", "bcd", "", "z𝒳\n"]
    models = url_filter.fit_character_models(
        create_dataframe(spark, EXAMPLES_SCHEMA, examples), order=2
    )
    expected = [
        (url, (log_likelihood(url, True) - log_likelihood(url, False)) / (len(url) + 1))
        for url in urls
    ]
    assert_rows_equal(
        url_filter.compute_log_ratios(
            create_dataframe(spark, "url string", [(url,) for url in urls]), models
        ),
        expected,
    )


def test_classifier_generalises_to_unseen_urls_despite_class_imbalance(spark):
    def build_example(n):
        is_rejected = n % 8 == 0
        return (
            f"https://{VOCABULARY[n]}{'-casino-win' if is_rejected else ''}.example/{VOCABULARY[-n]}/{n}",
            is_rejected,
        )

    classifier = url_filter.fit_classifier(
        create_dataframe(
            spark, EXAMPLES_SCHEMA, [*map(build_example, range(600)), (None, True)]
        )
    )
    holdout_df = create_dataframe(
        spark, EXAMPLES_SCHEMA, [*map(build_example, range(600, 800))]
    )
    result_df = url_filter.filter_urls(holdout_df, [], classifier)
    assert (
        result_df.filter((F.col("verdict") == "block") == F.col("is_rejected")).count()
        >= 196
    )
