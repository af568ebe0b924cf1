import pickle

import numpy as np

from factmill.llm.corpus import _PickledByValue, bounded_sample
from factmill.llm.secret_scan import SecretModel
from tests.support import collect_sorted_tuples


def test_model_pickled_by_value_unpickles_without_package(tmp_path):
    class NoPackageUnpickler(pickle.Unpickler):
        def find_class(self, module, name):
            assert not module.startswith("factmill")
            return super().find_class(module, name)

    (tmp_path / "model").write_bytes(
        pickle.dumps(_PickledByValue(SecretModel(np.ones(3))))
    )
    with (tmp_path / "model").open("rb") as file:
        assert NoPackageUnpickler(file).load().log_ratios.sum() == 3


def test_bounded_sample_has_requested_size_and_is_independent_of_partitioning(spark):
    samples = [
        collect_sorted_tuples(bounded_sample(spark.range(0, 5000, 1, n), 40, "id"))
        for n in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 40
