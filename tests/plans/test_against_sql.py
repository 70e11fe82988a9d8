"""Plans with an exact SQL equivalent must return the same rows as that SQL."""

import importlib
import pkgutil

import pytest

from tests.support.compare import assert_same_rows
from tidegauge import plans


def find_plans_with_sql():
    """Yield a test case for each plan with a matching constant in its sibling ``_sql`` module."""
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if module_info.name.endswith("_sql"):
            module = importlib.import_module(module_info.name.removesuffix("_sql"))
            for name, statement in vars(
                importlib.import_module(module_info.name)
            ).items():
                if (
                    name.isupper()
                    and not name.startswith("_")
                    and hasattr(module, name.lower())
                ):
                    yield pytest.param(
                        getattr(module, name.lower()), statement, id=name.lower()
                    )


@pytest.mark.parametrize(("plan", "statement"), list(find_plans_with_sql()))
def test_plan_matches_reference_sql(spark, data_dir, sql, plan, statement):
    assert_same_rows(plan(spark, data_dir), sql(statement))
