"""Test the corpus queries on the sample tables."""

import html
import re
import zlib

import pyarrow.parquet as pq

from tests.llm.brute_force import component_labels, shingles, similar_pairs
from wattloom.llm import queries


def sample(sample_dir: str, table_name: str):
    return pq.read_table(f"{sample_dir}/{table_name}.parquet").to_pandas()


def test_quality_verdicts_match_labels(spark, sample_root):
    data_dir = str(sample_root / "sf0.01")
    verdicts = queries.quality_verdicts(spark, data_dir).toPandas()
    failed_mask = (verdicts.n_words < 20) | (
        100 * verdicts.n_repeat_words > 30 * verdicts.n_words
    )
    assert (
        verdicts.base_failed.equals(failed_mask)
        and not verdicts.kept[failed_mask].any()
    )
    pass_rate = (
        verdicts[~failed_mask]
        .merge(sample(data_dir, "labels"))
        .groupby("quality")
        .kept.mean()
    )
    assert pass_rate[0] < 0.02 and pass_rate[1] > 0.98


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    predictions = queries.language_predictions(spark, sample_dir).toPandas()
    assert list(predictions.held_out) == [
        zlib.crc32(b"%d" % n) % 4 == 2 for n in predictions.doc_id
    ]
    held_out = predictions[predictions.held_out].merge(sample(sample_dir, "documents"))
    assert (held_out.lang_pred == held_out.lang).mean() > 0.97


def test_shingle_components_match_brute_force(spark, sample_dir):
    docs = sample(sample_dir, "documents").sort_values("doc_id")
    labels = component_labels(
        len(docs), similar_pairs([shingles(text) for text in docs.text])
    )
    components = (
        queries.shingle_components(spark, sample_dir).toPandas().sort_values("doc_id")
    )
    assert (
        list(components.component_id)
        == list(docs.doc_id.iloc[labels])
        != list(docs.doc_id)
    )


def test_extracted_text_matches_article_element(spark, sample_root):
    def extract_article(page: str) -> str:
        inner_html = re.sub(
            "</?b>", "", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        blocks = [
            " ".join(html.unescape(block).split())
            for block in re.split("<.*?>", inner_html)
        ]
        return "\n".join(filter(None, blocks))

    data_dir = str(sample_root / "sf0.01")
    result = (
        queries.article_texts(spark, data_dir)
        .toPandas()
        .merge(sample(data_dir, "pages"), "outer")
    )
    assert list(result.text) == [extract_article(page) for page in result.html]


def test_license_scan_detects_all_notices(spark, sample_dir):
    scanned = (
        queries.license_scan(spark, sample_dir)
        .select("doc_id", "has_license")
        .toPandas()
    )
    result = scanned.merge(sample(sample_dir, "documents"))
    assert result.has_license.any()
    assert result.has_license.equals(
        result.text.str.contains("[Ll]icense|rights reserved")
    )
