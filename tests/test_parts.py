"""Tables published in parts, and the base refreshed by order month."""
from rastro.plans import sync
from rastro.plans.inputs import Inputs
from rastro.sources import tables as T


def test_second_manifest_sync_changes_nothing(spark, odd, tmp_path):
    changes, audit = sync.run_manifest_sync(spark, odd, str(tmp_path))
    assert changes.count() == audit.first()["inseridos"] + audit.first()["removidos"] > 0
    again, audit = sync.run_manifest_sync(spark, odd, str(tmp_path))
    assert again.count() == audit.first()["inseridos"] == audit.first()["removidos"] == 0
    assert audit.first()["total_origem"] == Inputs(spark, odd).manifest_retained().count()
    assert T.read_manifest(spark, odd, T.MANIFEST_MIRROR).count() > 0
