"""Record-topic streaming: read, decode, de-duplicate, score, encode and write."""
