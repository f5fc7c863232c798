"""Each job against the SQL statement that states what it returns."""

import pytest

from longdoc.plans import curation, datasets, feed, headings, ordering, releases, reports
from tests.compare import assert_same

CASES = [
    (headings.blank_heading_punctuation, headings.BLANKED_HEADINGS_SQL),
    (headings.heading_words, headings.HEADING_WORDS_SQL),
    (headings.heading_keyword_hits, headings.KEYWORD_HITS_SQL),
    (headings.last_keyword_class, headings.LAST_KEYWORD_CLASS_SQL),
    (headings.heading_keyword_coverage, headings.KEYWORD_COVERAGE_SQL),
    (headings.heading_frequencies, headings.HEADING_FREQUENCIES_SQL),
    (headings.known_section_filter, headings.KNOWN_SECTION_SQL),
    (headings.strip_sentence_tags, headings.STRIP_SENTENCE_TAGS_SQL),
    (ordering.token_budget_filter, ordering.TOKEN_BUDGET_SQL),
    (ordering.longest_k, ordering.LONGEST_K_SQL),
    (ordering.seeded_shuffle, ordering.SEEDED_POSITION_SQL),
    (ordering.take_fraction, ordering.TAKE_FRACTION_SQL),
    (ordering.exclude_ids, ordering.EXCLUDE_IDS_SQL),
    (datasets.jsonl_roundtrip, datasets.PAPERS_SQL),
    (datasets.split_folders_roundtrip, datasets.PAPERS_SQL),
    (datasets.single_file_export, datasets.SINGLE_FILE_LINES_SQL),
    (datasets.partition_by_id_check, datasets.ROWS_PER_ID_SQL),
    (datasets.combine_splits, datasets.COMBINED_SPLITS_SQL),
    (curation.select_samples, curation.SELECTED_SAMPLES_SQL),
    (curation.split_dataset, curation.SPLIT_DATASET_SQL),
    (curation.select_and_split, curation.SELECTED_SPLITS_SQL),
    (curation.flat_training_pairs, curation.FLAT_TRAINING_PAIRS_SQL),
    (curation.clean_headings, curation.CLEANED_HEADINGS_SQL),
    (curation.flatten_pairs, curation.FLAT_PAIRS_SQL),
    (reports.id_counts, reports.ID_COUNTS_SQL),
    (reports.repeated_ids, reports.REPEATED_IDS_SQL),
    (reports.split_overlap, reports.SPLIT_OVERLAP_SQL),
    (reports.selection_funnel, reports.SELECTION_FUNNEL_SQL),
    (reports.token_budget_breakdown, reports.TOKEN_BUDGET_BREAKDOWN_SQL),
    (reports.budget_sweep, reports.BUDGET_SWEEP_SQL),
    (reports.cap_for_k, reports.CAP_FOR_K_SQL),
    (reports.length_histogram, reports.LENGTH_HISTOGRAM_SQL),
    (feed.feed_line_status, feed.FEED_LINE_STATUS_SQL),
    (feed.feed_status_counts, feed.FEED_STATUS_COUNTS_SQL),
    (feed.parse_feed, feed.PARSE_FEED_SQL),
    (feed.current_feed_corpus, feed.CURRENT_FEED_CORPUS_SQL),
    (feed.delivery_versions, feed.DELIVERY_VERSIONS_SQL),
    (feed.delivery_changes, feed.DELIVERY_CHANGES_SQL),
    (releases.refresh_corpus, feed.REFRESHED_CORPUS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, scale, job, sql):
    folder = f"{data_dir}/{scale}"
    assert_same(job(spark, folder), folder, sql)
