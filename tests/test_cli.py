import os
import subprocess
import sys

import duckdb


def test_run_and_wordcount_commands(small_dir, tmp_path):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": repo}
    out = tmp_path / "top"
    subprocess.run([sys.executable, "-m", "quarry", "--master", "local[2]", "run", "text.top_words_per_file",
                    small_dir, str(out)], check=True, env=env, cwd=tmp_path, timeout=600,
                   stdout=subprocess.DEVNULL, stderr=subprocess.DEVNULL)
    rows = duckdb.sql(f"SELECT count(*) FROM read_parquet('{out}/*.parquet')").fetchall()[0][0]
    assert rows > 0
    text = tmp_path / "in.txt"
    text.write_text("x y x\n")
    counts = tmp_path / "counts"
    subprocess.run([sys.executable, "-m", "quarry", "--master", "local[2]", "wordcount", str(text), str(counts)],
                   check=True, env=env, cwd=tmp_path, timeout=600,
                   stdout=subprocess.DEVNULL, stderr=subprocess.DEVNULL)
    lines = [l for f in sorted(os.listdir(counts)) if f.startswith("part-")
             for l in open(counts / f).read().splitlines()]
    assert lines == ["(x,2)", "(y,1)"]
