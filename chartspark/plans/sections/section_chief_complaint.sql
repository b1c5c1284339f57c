-- uses: held_entries
SELECT mrn, visit_id, 'ChiefComplaint' AS section_type, source_id, section_date, section_time,
       author_name,
       concat('Keluhan Utama: ', chief_complaint_text, array_to_string([
           ' | ' || part[1] || ': ' || part[2] FOR part IN [
               ['RPS (HPI)', hpi_summary],
               ['Riwayat Penyakit Dahulu', past_medical_history],
               ['Riwayat Keluarga', family_history],
               ['Catatan Hasil Pemeriksaan Penunjang', diagnostic_result_summary],
               ['Catatan Tindakan', planning_summary]
           ] IF trim(part[2], ' ') <> ''], '')) AS section_text
FROM held_entries WHERE kind = 'complaint' AND NOT is_deleted
