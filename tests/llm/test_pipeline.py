import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from countywatch.llm.corpus import resolve_tokenizer_path
from countywatch.llm.packing import VOCABULARY_FILE
from countywatch.runtime import write_table
from tests.llm.corpora import create_corpus_df, generate_text, replace_random_words


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rows = [
        (1, generate_text(1)),
        (2, generate_text(1) + "\nHome | News | Sport"),
        (3, generate_text(3, 300)),
        (4, replace_random_words(generate_text(3, 300), 1, 0)),
        *[(5, f"{generate_text(5)} mara@example.org {generate_text(6)}")]
        * 2,  # synthetic address
        (6, generate_text(7).replace(" ", " | ")),
        (7, None),
        (None, generate_text(8, 3000)),
    ]
    stage_df = input_df = create_corpus_df(spark, rows)
    doc_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        assert stage_df.columns == input_df.columns
        stage_df = write_table(
            stage(spark, stage_df, str(tmp_path)), str(tmp_path / name)
        )
        doc_ids_by_stage.append(sorted(row.doc_id or 0 for row in stage_df.collect()))
    assert doc_ids_by_stage[:4] == [
        [0, 1, 2, 3, 4, 5, 5],
        [0, 2, 3, 4, 5],
        [0, 2, 3, 5],
        [0, 2, 3, 5],
    ]

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(VOCABULARY_FILE))
    (piece,) = stage_df.filter("doc_id = 5").collect()
    expected = tokenizer.encode(f"{generate_text(5)} [EMAIL] {generate_text(6)}").ids
    assert np.frombuffer(piece.ids, "<u4").tolist() == [*expected, 0]


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    create_corpus_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
