"""Where the test tables live: the folder named by TEST_DATA_DIR holds
sf0.001, sf0.01, sf0.1 and odd."""

import os


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]
