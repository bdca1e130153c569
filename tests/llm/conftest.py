from conftest_llm import odd_docs  # the fixture is used by every module of this folder

__all__ = ["odd_docs"]
