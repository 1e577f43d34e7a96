"""Models trained on warehouse data: payment failure, GMV forecasting and customer segmentation."""
