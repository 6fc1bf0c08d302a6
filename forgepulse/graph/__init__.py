"""Analytics on the contributor-repository graph and the fork tree."""
