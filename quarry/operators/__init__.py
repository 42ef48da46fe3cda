"""The library's data work, as ``DataFrame -> DataFrame`` functions."""
