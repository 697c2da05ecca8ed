"""Jobs on workers that have no copy of this library, and tables whose columns clash with the operators' own."""

import os
import subprocess
import sys

from quarry.llm.toxicity import classify_toxicity

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
JOB = """
import sys
sys.path.append(sys.argv[1])
from quarry.llm.token_store import tokenized
from quarry.session import build_session
spark = build_session(master="local[2]", shuffle_partitions=2)
docs = spark.createDataFrame([(1, "one two"), (2, None)], "doc_id long, text string")
print("lengths", [r["n_tokens"] for r in tokenized(docs).orderBy("doc_id").collect()])
"""


def test_tokens_are_written_by_workers_without_the_library(tmp_path):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", JOB, ROOT], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300)
    assert "lengths [3, 1]" in done.stdout, done.stderr[-2000:]


def test_toxicity_with_a_label_column_in_the_documents(spark):
    """Made-up texts: a harsh word stands for toxic ones."""
    texts = [(i, f"you {'grotty' if i % 2 else 'kind'} person {i % 5}", "clash") for i in range(40)] + [(40, None, "clash"), (40, "", "clash")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, label string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(30)], "doc_id long, toxic int")
    scores = [(r["doc_id"], r["score"]) for r in classify_toxicity(docs, labels).collect()]
    assert len(scores) == 42 and all((score > 0.5) == (i % 2 == 1) for i, score in scores if i < 40)
