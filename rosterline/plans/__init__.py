"""End-to-end queries over a table folder, the segmentation job and the warehouse loads."""
