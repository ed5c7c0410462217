import pickle
import subprocess
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from tenderspark.llm import bpe, subwords
from tests.llm.corpus import generate_text


def test_pickled_models_run_without_package_installed(tmp_path):
    codec = bpe.Codec({bytes([byte]): byte for byte in range(256)} | {b"ba": 256})
    texts = pa.array([generate_text(i, 20) + " flagged" * (i % 2) for i in range(60)])
    model = subwords.train(texts, np.arange(60) % 2, subwords.TrainingConfig())

    def encode_and_predict():
        return (
            codec.encode(["ba" * 40, "abba"])[0].tolist(),
            model.predict(texts).tolist(),
        )

    script = "import pickle, sys; pickle.dump(pickle.load(sys.stdin.buffer)(), sys.stdout.buffer)"
    command = [
        sys.executable,
        "-c",
        f"import sys; sys.modules['tenderspark'] = None; {script}",
    ]
    result = subprocess.run(
        command,
        input=cloudpickle.dumps(encode_and_predict),
        cwd=tmp_path,
        capture_output=True,
        check=True,
    )
    assert pickle.loads(result.stdout) == encode_and_predict()
