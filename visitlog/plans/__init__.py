"""End-to-end jobs: each reads a tables folder and returns (and where asked, stores) a result."""
