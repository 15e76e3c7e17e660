"""Models for segmentation, recommendations, exit risk and band distribution projection."""
