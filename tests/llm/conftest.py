import pytest

from tidewater.shipping import ship_package


@pytest.fixture(autouse=True)
def package_on_executors(spark):
    ship_package(spark)
